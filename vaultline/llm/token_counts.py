"""Counting tokens of a byte-pair vocabulary with array operations.

Texts are cut into parts that no token crosses, and the parts not seen before
are held as one ragged array of symbols.  In each round every part joins its
lowest-ranked pair, all parts at the same time.  When no pair is left, the
surviving symbols are the tokens.

Null texts count as empty.  Repeated rows each get their row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vaultline.llm.pieces import Vocabulary, model_bytes
from vaultline.llm.remembered import PartMemory
from vaultline.llm.texts import map_texts

NEVER = np.iinfo(np.int32).max


class PairMerger:
    """Joins symbols by rank; a symbol is a character or a piece."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        characters = sorted(set("".join(ids)))
        self.codes = np.array([ord(c) for c in characters], np.uint32)
        symbols = {c: i for i, c in enumerate(characters)}
        for piece in ids:
            symbols.setdefault(piece, len(symbols))
        # An unjoined character without a piece of its own is spelled in bytes.
        self.width = np.array([1 if s in ids else len(s.encode()) for s in symbols], np.int64)
        order = sorted(set(vocabulary.scores.values()), reverse=True)
        rank = {score: i for i, score in enumerate(order)}
        self.size = len(symbols) + 1  # the last number is for unknown characters
        pairs, late = {}, set()
        for piece in ids:
            r = rank[vocabulary.scores[piece]]
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                if a in symbols and b in symbols:
                    pairs[symbols[a] * self.size + symbols[b]] = r, symbols[piece]
                    late.update(s for s in (a, b) if s in ids and len(s) > 1 and r <= rank[vocabulary.scores[s]])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.made = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        # Once such a piece stands, a pair with it can come before the next pair
        # of its own rank, so only the leftmost is joined in a round.
        self.single = np.zeros(len(order), bool)
        self.single[[rank[vocabulary.scores[s]] for s in late]] = True

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NEVER), self.made[at]

    def count(self, parts: list[str]) -> list[int]:
        """Tokens of each part."""
        if not parts:
            return []
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        symbol = np.where(known, at, self.size - 1).astype(np.int64)
        part = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        total = np.zeros(len(parts), np.int64)
        unknown = codes[~known]
        np.add.at(total, part[~known], 1 + (unknown > 0x7F) + (unknown > 0x7FF) + (unknown > 0xFFFF))
        rank, made = self._pairs(symbol, part)
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            open_ = lowest < NEVER
            lengths = np.diff(np.r_[starts, len(part)])
            if not open_.all():
                # Finished parts leave the array with their symbols counted.
                stays = np.repeat(open_, lengths)
                done = ~stays & (symbol < self.size - 1)
                total += np.bincount(part[done], self.width[symbol[done]], len(parts)).astype(np.int64)
                symbol, part, rank, made = symbol[stays], part[stays], rank[stays], made[stays]
                lowest, lengths = lowest[open_], lengths[open_]
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, lengths))
            first = np.r_[True, part[chosen[1:]] != part[chosen[:-1]]]
            chosen = chosen[first | ~self.single[rank[chosen]]]
            # Of pairs that overlap, every second one is joined, from the left.
            run = np.r_[True, chosen[1:] != chosen[:-1] + 1]
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[chosen] = made[chosen]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep)[chosen] - 1
            symbol, part, rank, made = symbol[keep], part[keep], rank[keep], made[keep]
            # Only pairs with a new symbol have changed.
            changed = np.r_[moved, np.maximum(moved - 1, 0)]
            rank[changed], made[changed] = self._pairs(symbol, part, changed)
        return total.tolist()

    def _pairs(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that begin at ``at`` (everywhere, if None)."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, made = self._look_up(symbol[at], symbol[after])
        return np.where((after > at) & (part[after] == part[at]), rank, NEVER).astype(np.int32), made


#: Characters of parts (each counts for 48 more) whose number of tokens a task remembers.
MEMORY = 28_000_000


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n_bytes, n_tokens and whether there are more tokens than ``limit``, of every document.

    ``model`` is the path of a SentencePiece model, by default the one in the
    folder that TOKENIZER_DIR names.
    """
    data = model_bytes(model)

    def prepare():
        vocabulary = Vocabulary(data)
        counts = PartMemory(PairMerger(vocabulary).count, MEMORY)

        def count(texts: list[str | None]) -> dict[str, list]:
            parts = [vocabulary.parts(t or "") for t in texts]
            counts.learn(parts)
            n = [sum(map(counts.__getitem__, p)) for p in parts]
            return {"n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": n, "over_limit": [x > limit for x in n]}

        return count

    return map_texts(docs, prepare, "n_bytes long, n_tokens long, over_limit boolean", (id_col,), text)
