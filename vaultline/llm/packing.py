"""Packing tokenized documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence.  Which pieces share a
sequence depends on their lengths alone, so the plan is made from the number of
pieces of each length (never more than the sequence is long) and then dealt out
to the pieces on Spark.

The plan fills sequences from the longest pieces down.  The gap behind a piece
is closed by one, two or three pieces whose lengths add up to it exactly, as
long as there are some; where none fit exactly, the longest piece that fits goes
in and the rest of the gap is tried again.

Null texts count as empty; every document has at least its end mark.  Repeated
rows are packed each.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vaultline.llm.pieces import SIGNS
from vaultline.llm.remembered import PartMemory
from vaultline.llm.texts import map_texts
from vaultline.session import materialize

#: Tasks that number the pieces of one length.
NUMBERED_BY = 256
#: Characters of parts that a task remembers.
MEMORY = 30_000_000

WORD_END = "</w>"
#: Letters of words that need nothing but their bytes looked up.
LETTERS = "a-zß-öø-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
#: Signs between a word and a space.
SIGN = re.compile(rf"[{SIGNS}](?<=[{LETTERS}].)[{SIGNS}]*+(?![^ ])")
#: A capital that may be composed with a mark behind it, which its small letter may not be, or the reverse.
MARKED = re.compile("[A-Z][^\x00-\xff]")


class PartTokenizer:
    """Token ids of white-space separated parts, as little-endian 32-bit numbers.

    Right for vocabularies that drop white space and case, split letters from
    signs and mark the last token of each word.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Plain words between spaces need neither be normalized nor searched for signs.
        by_byte = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain = {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, by_byte]}}
        self.word_tokenizer = Tokenizer.from_str(json.dumps(json.loads(vocabulary) | plain))
        names = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(names.values()) + 1, bool)
        self.is_last[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        joined, words = self._whole(["Été,\n (a) ", "été"])[0], self._words(["été", ",", "(", "a", ")"])
        if joined != b"".join(words):
            raise ValueError("the vocabulary doesn't tokenize words on their own, so texts can't be cut between them")
        self.known = PartMemory(self._parts, MEMORY)

    def _whole(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of runs of small letters or signs; many are encoded as one text, which is faster."""
        for start in range(0, len(words), 1_000):
            some = words[start : start + 1_000]
            ids = np.array(self.word_tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
            if len(ends) != len(some):
                raise ValueError("a word has no last token, or several")
            data = ids.tobytes()
            yield from (data[i:j] for i, j in zip([0, *ends], ends))

    def _parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of any parts."""
        plain = [*map(WORD.fullmatch, parts)]
        words = self._words([*compress(parts, plain)])
        others = iter(self._whole([p for p, word in zip(parts, plain) if not word]))
        return (next(words if word else others) for word in plain)

    def _split(self, text: str) -> list[str]:
        """Parts of the text that have its ids, alike for a word in any case and before any sign."""
        text = text.replace("\n", " ")
        small = text.encode().lower().decode()
        if any(token in small for token in self.special):
            return text.split(" ")
        return SIGN.sub(r" \g<0>", small if text.isascii() or not MARKED.search(text) else text).split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        return map(b"".join, self.known.results([*map(self._split, texts)]))


@lru_cache(1)
def part_tokenizer(vocabulary: str) -> PartTokenizer:
    """Kept by a worker from task to task, with the parts it knows."""
    return PartTokenizer(vocabulary)


def cut_pieces(
    docs: DataFrame, vocabulary: str | None = None, size: int = 2048, end: int = 0, id_col: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """The pieces of every document: piece (from 0), start, length, ids_crc32 and, if wanted, ids (binary).

    ``vocabulary`` is the path of a tokenizers file, by default word_bpe_49k.json
    in the folder that TOKENIZER_DIR names.  The id ``end`` follows each document.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], "<u4").tobytes()

    def prepare():
        tokenizer = part_tokenizer(data.value)

        def cut(texts: list[str | None]) -> dict[str, list]:
            pieces = []
            for ids in tokenizer.encode([t or "" for t in texts]):
                ids += last
                cuts = [ids[at : at + 4 * size] for at in range(0, len(ids), 4 * size)]
                pieces.append([(i, i * size, len(c) // 4, zlib.crc32(c), *([c] if with_ids else [])) for i, c in enumerate(cuts)])
            return {"pieces": pieces}

        return cut

    fields = f"pieces array<struct<piece:int,start:long,length:long,ids_crc32:long{',ids:binary' if with_ids else ''}>>"
    return map_texts(docs, prepare, fields, (id_col,), text).select(id_col, F.inline("pieces"))


class Shelf:
    """How many pieces of each length are left, with sums of two lengths looked up."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        # The longer length of a pair with this sum, as last seen; -1 once there is none.
        # Counts only fall, so a sum without a pair stays without one.
        self.pair = np.zeros(len(counts), np.int64)

    def has(self, *lengths: int) -> bool:
        return all(self.counts[n] >= lengths.count(n) for n in lengths)

    def two(self, total: int) -> tuple[int, ...]:
        """Two lengths with this sum."""
        a = int(self.pair[total])
        if a > 0 and self.has(a, total - a):
            return a, total - a
        if a < 0 or total < 2:
            return ()
        left = self.counts[1:total] > 0
        found = np.flatnonzero(left & left[::-1]) + 1
        found = found[found * 2 >= total]
        if len(found) and found[0] * 2 == total and self.counts[found[0]] < 2:
            found = found[1:]
        self.pair[total] = found[-1] if len(found) else -1
        return (int(found[-1]), total - int(found[-1])) if len(found) else ()

    def three(self, total: int) -> tuple[int, ...]:
        """Three lengths with this sum."""
        first = np.flatnonzero(self.counts[1 : total - 1]) + 1 if total > 2 else ()
        for a in reversed(first):
            if self.pair[total - a] < 0:
                continue
            rest = self.two(total - int(a))
            if rest and self.has(int(a), *rest):
                return int(a), *rest
        return ()

    def longest(self, room: int) -> int:
        """The greatest length that fits, or 0."""
        fits = np.flatnonzero(self.counts[: room + 1])
        return int(fits[-1]) if len(fits) else 0


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, lengths of their pieces), for ``counts`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    shelf, plan = Shelf(left), []
    while longest := shelf.longest(size):
        lengths = (longest,)
        while room := size - sum(lengths):
            # The pieces taken so far are no longer on the shelf.
            for n in lengths:
                shelf.counts[n] -= 1
            more = (room,) if shelf.counts[room] else shelf.two(room) or shelf.three(room)
            if not more:
                more = tuple(filter(None, (shelf.longest(room),)))
            for n in lengths:
                shelf.counts[n] += 1
            if not more:
                break
            lengths += more
        alike = min(int(shelf.counts[n]) // lengths.count(n) for n in set(lengths))
        for n in lengths:
            shelf.counts[n] -= alike
        plan.append((alike, lengths))
    return plan


def places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first piece, its sequence, its offset); later pieces follow in later sequences."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for alike, lengths in plan:
        offset = 0
        for n in lengths:
            rows.setdefault(n, []).append((used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + alike
            offset += n
        sequence += alike
    return {n: np.array(r, np.int64) for n, r in rows.items()}


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (with a column length) with their sequence_id and offset.

    Other columns must differ from those names.  ``pieces`` is read twice and must
    give the same rows each time, as stored tables do.
    """
    names = pieces.columns
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(n is None or not 0 < n <= size for n in counts):
        raise ValueError(f"lengths must lie between 1 and {size}")
    spots = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, size)))

    # Pieces of equal length are numbered in groups dealt by hash, so a very common length fills no task.
    group = F.pmod(F.xxhash64(*names), F.lit(NUMBERED_BY)).cast("int")
    dealt = pieces.select("*", group.alias("_group"))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "_group", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*names))
    numbered = dealt.select("*", within.alias("_within")).join(sizes, ["length", "_group"])
    numbered = numbered.select(*names, (F.col("_before") + F.col("_within") - 1).alias("_number"))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("length")
        for batch in batches:
            length, number = batch.column(at).to_numpy(), batch.column(len(names)).to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length).tolist():
                rows, mine = spots.value[n], np.flatnonzero(length == n)
                row = rows[np.searchsorted(rows[:, 0], number[mine], side="right") - 1]
                sequence[mine], offset[mine] = row[:, 1] + number[mine] - row[:, 0], row[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = 2048, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with the sequence it goes to and its place there.

    ``cut_pieces`` with the same arguments gives the token ids for each piece.
    """
    pieces = cut_pieces(docs, vocabulary, size, id_col=id_col, text=text, with_ids=False)
    return pack(materialize(pieces, "token-pieces"), size)
