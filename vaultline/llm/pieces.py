"""The vocabulary of a SentencePiece model, and cutting texts where no piece can cross."""

from __future__ import annotations

import os
import re

import sentencepiece

SPACE_MARK = "▁"
#: Latin letters, and the signs of ASCII, as ranges for patterns.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"


def model_bytes(path: str | None) -> bytes:
    """The model file (about half a megabyte), read once and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Vocabulary:
    """Pieces and their scores, without control, unknown and byte pieces."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        self.surface = [b""] * n
        for i in range(n):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface[i] = bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.ids[piece] = i
                self.scores[piece] = processor.get_score(i)
                self.surface[i] = piece.replace(SPACE_MARK, " ").encode()
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces to spell unknown characters with")
        if processor.encode("a  ﬁ ", out_type=str) != processor.encode(f"a{SPACE_MARK * 2}ﬁ{SPACE_MARK}", out_type=str):
            raise ValueError("the model changes texts before it splits them")
        joined = [p for p in self.ids if len(p) > 1]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in joined):
            raise ValueError("the model has pieces that reach over a space")
        # Characters that only stand alone end a part, too.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in joined))
        if not alone:
            raise ValueError("the model has pieces that reach over a line")
        # So does a letter before a sign, unless a piece holds both.
        mixed = any(re.search(f"[{LETTERS}][{SIGNS}]", p) for p in joined)
        ends = "" if mixed else f"(?![{SIGNS}])"
        self.part = re.compile(
            f"(?=[^{alone}]){SPACE_MARK}*+(?:[^{SPACE_MARK}{alone}{LETTERS}]++|[{LETTERS}]++{ends})*+[{LETTERS}]*+|[{alone}]"
        )

    def parts(self, text: str) -> list[str]:
        """The text with spaces marked, cut so that every piece lies in one part."""
        return self.part.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []
