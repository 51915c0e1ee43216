"""Aligning the tokens of two vocabularies over the same texts.

Both vocabularies cut a text's bytes into tokens.  Byte offsets where a token
of each ends are shared cuts; they divide the tokens into groups, and the tokens
of a group correspond.  The cuts are found by divide and conquer: a shared cut
near the middle is looked up by bisection, then both halves are searched on
their own, until an interval holds no cut and is a group.

Both vocabularies always end a token before a space that follows other than a
space and precedes a letter or sign, so texts are taken apart there, and parts
that come up again aren't aligned again.

Over all documents it is counted how many hold a pair of ids linked, that is in
one group.  Documents are handled in blocks: a block's distinct pairs are counted
once, and only their totals come back to it.

Null and empty texts have no tokens.  Neither have texts that a vocabulary can't
give back byte by byte.  Repeated rows count each.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vaultline.llm.pieces import Vocabulary, model_bytes
from vaultline.llm.remembered import PartMemory
from vaultline.llm.texts import TEXTS_AT_ONCE
from vaultline.session import materialize

#: Distinct pairs of its documents after which a block is full; one document can hold more.
BLOCK_PAIRS = 2_000_000
#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 32

#: Where texts are taken apart.
CUT = re.compile(r"(?<=[^ ])(?= [^\s\u180e])")


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def groups(a: np.ndarray, b: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
    """Groups of tokens as rows of (first, end) of ``a`` and (first, end) of ``b``, in order.

    ``a`` and ``b`` hold the offsets where tokens end, ascending, with the same last one.
    ``first`` has such rows for parts that are known to end together; all are searched at once.
    """
    a, b = np.asarray(a), np.asarray(b)
    rows = np.array([[0, len(a), 0, len(b)]]) if first is None else first
    step, found = np.zeros(len(rows), np.int64), []
    while len(rows):
        a1, a2, b1, b2 = rows.T
        # The last token's end is shared already, so only ends before it can cut.  They are tried from the middle outwards.
        i = (a1 + a2 - 1) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        inside = (a1 <= i) & (i < a2 - 1)
        i = np.where(inside, i, a1)
        j = np.searchsorted(b, a[i])
        cut = inside & (b[j] == a[i])
        over = ~cut & (step + 1 >= a2 - a1)
        found.append(rows[over])
        left, right = np.stack([a1, i + 1, b1, j + 1], 1)[cut], np.stack([i + 1, a2, j + 1, b2], 1)[cut]
        on = ~cut & ~over
        rows, step = np.concatenate([rows[on], left, right]), np.concatenate([step[on] + 1, np.zeros(2 * len(left), np.int64)])
    done = np.concatenate(found)
    return done[np.argsort(done[:, 0])]


class Aligner:
    """Tokens, groups and linked pairs of texts."""

    def __init__(self, byte_level: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        values = byte_values()
        vocabulary = self.first.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if values.keys() >= set(token):
                self.bytes_a[i] = bytes(map(values.__getitem__, token))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = Vocabulary(model).surface
        self.length_a, self.length_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.n_names = max(len(self.bytes_a), len(self.bytes_b))
        self.names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.n_names)], object)
        self.known = PartMemory(self._align, 8_000_000)

    def _align(self, parts: list[str]) -> Iterator[tuple | None]:
        """For each part: n_a, n_b, n_groups, n_links, the groups as text, its pairs and how often each is linked.

        The text ends with a semicolon, and a pair can come several times.
        """
        encoded = [e.ids for e in self.first.encode_batch_fast(parts, add_special_tokens=False)]
        # The model puts a space in front itself.
        pieces = self.second.encode([p[1:] for p in parts], num_threads=1)
        bytes_a, bytes_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        whole = [b"".join(map(bytes_a, a)) == p.encode() == b"".join(map(bytes_b, b)) for p, a, b in zip(parts, encoded, pieces)]
        aligned = self._link([*compress(encoded, whole)], [*compress(pieces, whole)]) if any(whole) else iter(())
        return (next(aligned) if w else None for w in whole)

    def _link(self, first: list[list[int]], second: list[list[int]]) -> Iterator[tuple]:
        """What ``_align`` gives, for the ids of parts that both vocabularies give back."""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (first, second))
        edge_a, edge_b = (np.cumsum([0, *map(len, ids)]) for ids in (first, second))
        parts = np.stack([edge_a[:-1], edge_a[1:], edge_b[:-1], edge_b[1:]], 1)
        a1, a2, b1, b2 = groups(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), parts).T
        n_a, n_b = a2 - a1, b2 - b1
        edge = np.searchsorted(a1, edge_a)

        # A group's ids of the first vocabulary stand before those of the second, each with the sign behind it.
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.repeat(b1, n_a)] = a
        text[np.arange(len(b)) + np.repeat(a2, n_b)] = b
        text[a2 - 1 + b1] += self.n_names
        text[b2 - 1 + a2] += 2 * self.n_names
        text = self.names[text].tolist()

        # Ids that a long group repeats are paired once.
        long = (n_a > 8) | (n_b > 8)
        size = np.where(long, 0, n_a * n_b)
        ends = np.cumsum(size)
        group = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(group)) - (ends - size)[group]
        pairs = (a[a1[group] + at // n_b[group]] * PAIR + b[b1[group] + at % n_b[group]]).tobytes()
        once = np.ones(len(group), np.int64).tobytes()
        more: dict[int, list[bytes]] = {}
        for g in np.flatnonzero(long).tolist():
            (x, n), (y, m) = (np.unique(ids, return_counts=True) for ids in (a[a1[g] : a2[g]], b[b1[g] : b2[g]]))
            held = more.setdefault(int(np.searchsorted(edge, g, side="right")) - 1, [b"", b""])
            held[0] += np.add.outer(x * PAIR, y).tobytes()
            held[1] += np.multiply.outer(n, m).tobytes()

        links = np.diff(np.concatenate([[0], np.cumsum(n_a * n_b)])[edge]).tolist()
        cuts = (8 * np.concatenate([[0], ends])[edge]).tolist()
        places = (edge_a + edge_b).tolist()
        for k, (x, y, n) in enumerate(zip(first, second, np.diff(edge).tolist())):
            own, times = pairs[cuts[k] : cuts[k + 1]], once[cuts[k] : cuts[k + 1]]
            if k in more:
                own, times = own + more[k][0], times + more[k][1]
            yield len(x), len(y), n, links[k], "".join(text[places[k] : places[k + 1]]), own, times

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text what ``_align`` gives for a part, with the digest of the groups and sorted pairs."""
        split = [CUT.split(" " + text) if text else [] for text in texts]
        self.known.learn(split)
        none = np.zeros(0, np.int64)
        for parts in split:
            often = Counter(parts)
            results = [self.known[p] for p in often]
            if not parts or None in results:
                yield 0, 0, 0, 0, "", none, none
                continue
            weight = np.fromiter(often.values(), np.int64, len(often))
            sums = weight @ np.array([r[:4] for r in results], np.int64)
            digest = hashlib.sha256("".join([self.known[p][4] for p in parts])[:-1].encode()).hexdigest()
            pairs = np.frombuffer(b"".join([r[5] for r in results]), np.int64)
            times = np.frombuffer(b"".join([r[6] for r in results]), np.int64)
            times = times * np.repeat(weight, [len(r[5]) // 8 for r in results])
            distinct, place = np.unique(pairs, return_inverse=True)
            linked = np.zeros(len(distinct), np.int64)
            np.add.at(linked, place, times)
            yield *sums.tolist(), digest, distinct, linked


@lru_cache(1)
def aligner(byte_level: str, model: bytes) -> Aligner:
    """Kept by a worker from task to task, with the parts it knows."""
    return Aligner(byte_level, model)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def align_texts(docs: DataFrame, byte_level: str | None = None, model: str | None = None, id_col: str = "doc_id", text: str = "text", block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Tokens of every document by both vocabularies, with its linked pairs.

    Columns: the id, n_a, n_b, n_groups, n_links, groups_sha256, block, pairs
    (sorted) and times (how often each is linked).  ``byte_level`` is the path of
    a tokenizers file and ``model`` of a SentencePiece model, by default those in
    the folder that TOKENIZER_DIR names.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = docs.sparkSession.sparkContext.broadcast((file.read(), model_bytes(model)))
    chosen = docs.select(id_col, text)
    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, pairs array<long>, times array<long>"
    schema = T.StructType([chosen.schema[0], *T._parse_datatype_string(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*data.value).align
        # Blocks never reach over tasks, so their numbers begin with the task's.
        block, filled = TaskContext.get().partitionId() << 32, 0
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                part = whole.slice(start, TEXTS_AT_ONCE)
                rows, blocks = list(align(part.column(1).to_pylist())), []
                for row in rows:
                    if filled and filled + len(row[5]) > block_pairs:
                        block, filled = block + 1, 0
                    filled += len(row[5])
                    blocks.append(block)
                n_a, n_b, n_groups, n_links, digests, pairs, times = zip(*rows)
                plain = [pa.array(c) for c in (n_a, n_b, n_groups, n_links, digests, blocks)]
                yield pa.RecordBatch.from_arrays([part.column(0), *plain, _lists(pairs), _lists(times)], schema.names)

    return chosen.mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each block of ``aligned`` its distinct pairs and how many of its documents hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}

        def counted(block: int) -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held.pop(block)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n)], ["block", "pair", "n"])

        for batch in batches:
            for block, pairs in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block not in held:
                    # Blocks are stored one after the other; one that comes up again is counted in two rows.
                    yield from map(counted, list(held))
                held.setdefault(block, []).append(pairs.values.to_numpy())
        yield from map(counted, list(held))

    return aligned.select("block", "pairs").mapInArrow(run, "block long, pair long, n long")


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of block, pairs and times.

    A pair's count is the number of documents that hold it.  count_sum adds it up
    over all links of a document; n_best counts the links whose count no other
    pair with the same first id exceeds.  ``aligned`` is read several times and
    must be stored.
    """
    counts = materialize(count_pairs(aligned), "pair-counts")
    total = counts.groupBy("pair").agg(F.sum("n").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    total = materialize(total, "pair-totals")
    highest = total.groupBy("a").agg(F.max("docs").alias("highest"))
    scored = total.join(highest, "a").select("pair", F.when(F.col("docs") == F.col("highest"), F.col("docs")).otherwise(-F.col("docs")).alias("docs"))
    answers = counts.select("block", "pair").join(scored, "pair").select("block", "pair", "docs")

    names = [c for c in aligned.columns if c not in ("block", "pairs", "times")]
    schema = T.StructType([*(aligned.schema[c] for c in names), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        pairs, docs = known["pair"].to_numpy(), known["docs"].to_numpy()
        order = np.argsort(pairs)
        pairs, docs = pairs[order], docs[order]
        best, total = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        for i, (own, times) in enumerate(zip(rows["pairs"], rows["times"])):
            if len(own):
                count, times = docs[np.searchsorted(pairs, own.values.to_numpy())], times.values.to_numpy()
                # Counts of pairs that aren't the best of their first id are negative.
                best[i], total[i] = times[count > 0].sum(), times @ np.abs(count)
        return pa.table([*(rows[c] for c in names), pa.array(best), pa.array(total)], names=schema.names)

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema)


def align_documents(docs: DataFrame, byte_level: str | None = None, model: str | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its numbers of tokens, groups and links, and how common its links are."""
    return score_links(materialize(align_texts(docs, byte_level, model, id_col, text), "aligned-texts"))
