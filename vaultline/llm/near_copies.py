"""Texts that share most of their word n-grams, found by pruned MinHash comparison.

Every text gets MinHash values of its set of five-word shingles.  Texts that
agree in a band of values are candidates.  Their remaining values are compared
a few at a time; as soon as it is unlikely, given the matches so far, that the
Jaccard similarity reaches the threshold, the pair is dropped.  What is left
links texts to groups, and within a group similarities are computed exactly,
from the shingles themselves.

Texts with equal shingles are handled as one with a number of copies.  Texts of
fewer than five words have one shingle, all their words.  Null texts and texts
without words link with nothing.  Repeated ids are documents of their own.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.links import compare_members, components, with_lowest
from vaultline.llm.texts import key_of, map_texts
from vaultline.session import materialize

WORDS = 5
#: Bands of values: at a similarity of 0.8, all bands miss a pair once in 14,000 times.
BANDS, ROWS = 24, 5
#: Values compared before a pair is judged again.
STEP = 24
#: Pairs less likely than this to reach the threshold are dropped.
TOLERANCE = 1e-5

_rng = np.random.default_rng(5)
_MIX = _rng.integers(1 << 62, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _rng.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    if len(words) < WORDS:
        hashed = np.r_[hashed, np.zeros(WORDS - len(words), np.uint64)]
    mixed = np.zeros(len(hashed) - WORDS + 1, np.uint64)
    for i, factor in enumerate(_MIX):
        mixed += hashed[i : i + len(mixed)] * factor
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def minhash(items: np.ndarray) -> bytes:
    """The low 16 bits of the smallest value of each of the hash functions."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 2048):
        part = items[at : at + 2048, None] * _FACTORS + _SHIFTS
        low = np.minimum(low, part.min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint16).tobytes()


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many values, the matches a pair needs to stay.

    With any similarity equally likely before, m matches among n values make
    it beta distributed; its chance to reach the threshold is that of at most m
    successes in n + 1 trials at the threshold.
    """
    needed = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _likely(a: list[bytes], b: list[bytes], needed: dict[int, int]) -> np.ndarray:
    """Pairs of MinHash values that survive every step."""
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
    left, right = (i.ravel() for i in np.indices((len(x), len(y))))
    matches = np.zeros(len(left), np.int64)
    for n, least in needed.items():
        for i in range(n - STEP, n):
            matches += x[left, i] == y[right, i]
        stays = matches >= least
        left, right, matches = left[stays], right[stays], matches[stays]
    linked = np.zeros((len(x), len(y)), bool)
    linked[left, right] = True
    return linked


def _similar(a: list[bytes], b: list[bytes], threshold: float) -> np.ndarray:
    """Which sets of shingles have at least the given Jaccard similarity."""
    sizes_a, sizes_b = (np.array([len(s) // 8 for s in x]) for x in (a, b))
    left, right = (np.frombuffer(b"".join(x), np.uint64) for x in (a, b))
    values = np.unique(left)
    at = np.minimum(np.searchsorted(values, right), len(values) - 1)
    at = np.where(values[at] == right, at, len(values))  # others share one place, never marked
    own = np.searchsorted(values, left)
    starts = np.r_[0, np.cumsum(sizes_b)[:-1]]
    linked = np.zeros((len(a), len(b)), bool)
    mark = np.zeros(len(values) + 1, np.int32)
    end = 0
    for i, size in enumerate(sizes_a):
        begin, end = end, end + size
        mark[own[begin:end]] = 1
        common = np.add.reduceat(mark[at], starts)
        mark[own[begin:end]] = 0
        linked[i] = common >= threshold * (size + sizes_b - common) - 1e-9
    return linked


def _row_key(id_: Column, hash_: Column) -> Column:
    """Tells rows apart by id and text, also null ids, in a column ``key`` to join on."""
    return F.md5(F.concat(key_of(id_), F.lit(":"), hash_.cast("string"))).alias("key")


def link_texts(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, class_id, n_links and ``kept`` of every document.

    ``n_links`` counts the other documents at least ``threshold`` alike;
    ``class_id`` is the smallest id that links lead to; the document with that
    id is kept.  ``hash`` is a hash of the text, ``fingerprint`` of its shingles.
    """

    def prepare():
        def sketch(texts: list[str | None]) -> dict[str, list]:
            sets = [shingles(t) for t in texts]
            return {
                "fingerprint": [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets],
                "values": [minhash(s) if len(s) else None for s in sets],
            }

        return sketch

    source = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), F.col(text).alias("body"))
    source = source.select("doc.id", "doc.hash", "body")
    read = materialize(map_texts(source, prepare, "fingerprint string, values binary", ("id", "hash"), "body"), "sketches")
    doc = F.struct("id", "hash")
    classes = read.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("copies"), F.min(doc).alias("first"), F.first("values").alias("values")
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "text-classes")

    band = lambda b: F.xxhash64(b, F.col("values").substr(b * (2 * ROWS) + 1, F.lit(2 * ROWS)))
    bands = classes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("group"))
    bands = materialize(bands, "text-bands")
    sizes = bands.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("node").alias("sum"))
    # Bands that bring the same texts together are compared once.
    sizes = sizes.where("n > 1").groupBy("n", "who", "sum").agg(F.min("group").alias("group")).select("group", "n")
    sizes = materialize(sizes, "text-buckets")
    met = bands.join(sizes.select("group"), "group").join(classes.select("node", "values"), "node")
    met = met.select("group", "node", F.lit(1).cast("long").alias("copies"), F.col("values").alias("item"))
    needed = least_matches(threshold)
    likely = compare_members(met, sizes, lambda a, b: _likely(a, b, needed)).select("node", "peer")
    groups = materialize(components(likely, "text-candidates"), "text-groups")

    # The texts of groups are read again, one for each class.
    wanted = classes.join(groups, "node").select("node", "copies", "component", _row_key(F.col("first.id"), F.col("first.hash")))
    bodies = source.select(_row_key(F.col("id"), F.col("hash")), "body").join(wanted, "key")
    exact = map_texts(bodies, lambda: lambda texts: {"item": [shingles(t).tobytes() for t in texts]}, "item binary", ("component", "node", "copies"), "body")
    members = exact.dropDuplicates(["node"]).select(F.col("component").alias("group"), "node", "copies", "item")
    sizes = groups.groupBy(F.col("component").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    linked = materialize(compare_members(members, sizes, lambda a, b: _similar(a, b, threshold)), "text-links")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    final = materialize(components(linked.select("node", "peer"), "text-linked"), "text-components")
    led = with_lowest(classes.select("node", "first").join(final, "node"), "component", "first", "lead").select("node", "lead")
    result = (
        classes.join(links, "node", "left")
        .join(led, "node", "left")
        .select("fingerprint", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("lead", "first").alias("lead"))
    )
    joined = read.join(materialize(result, "text-results"), "fingerprint", "left")
    lead = F.coalesce("lead", doc)
    return joined.select(
        F.col("id").alias(id_col), lead["id"].alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        (doc == lead).alias("kept"), "hash", "fingerprint",
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that have a near copy of a lower id.

    Of repeated rows one stays.  Documents without words all stay.
    """
    linked = link_texts(docs, threshold, id_col, text)
    verdicts = linked.where("kept").select(_row_key(F.col(id_col), F.col("hash")), "fingerprint").groupBy("key").agg(
        F.bool_or(F.col("fingerprint").isNull()).alias("empty")
    )
    rows = docs.select(_row_key(F.col(id_col), F.xxhash64(text)), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # The join has brought repeated rows together, so numbering them moves nothing.
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(verdicts, "key").withColumn("place", place).where("place = 1 OR empty").select("row.*")
