"""Near-duplicate vectors, found in sorted orders of random hashes.

A pass gives every vector the signs of its products with random directions,
sorts the vectors by these bits and compares each with the next few.  Close
vectors agree in most bits and so lie together in some of the passes.  Pairs at
or above the threshold are united across passes.  How many passes it takes
depends on how densely the vectors lie: the first ones follow from their number,
as if they were spread evenly, and their number is doubled until that hardly
unites any more.  Within the components found, all vectors are then compared, so
direct links are counted in full.

Equal vectors are handled as one with a number of copies.  Vectors that are
null, zero, or have null or non-finite components link with nothing, as do
vectors of another length.  Repeated ids are vectors of their own, with one id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.links import compare_members, components, lowest_labels, with_lowest
from vaultline.session import materialize

#: Sign bits that a pass sorts by, and following vectors compared with each.
BITS, WINDOW = 48, 64
#: Chance at which a pair just at the threshold may be missed by the first passes, and the share of
#: links between components that doubling the passes may still add at the end.
MISSED = 0.005
#: Rows compared with their neighbours at a time.
ROWS = 4096


def passes_needed(n: int, threshold: float) -> int:
    """Passes after which a pair at the threshold among evenly spread vectors was in a common window with near certainty.

    Two vectors share a window if they agree in about log2(n / WINDOW) bits.
    """
    agree = 1 - math.acos(threshold) / math.pi
    met = agree ** max(0.0, math.log2(max(n, 1) / WINDOW) + 1)
    return 1 if met >= 1 else math.ceil(math.log(MISSED) / math.log(1 - met))


def _hashes(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """A row for each vector and pass: pass, bits, node and item."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(BITS, dtype=np.int64)
        for batch in batches:
            node, items = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            widths = np.array([len(x) // 8 for x in items])
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                x = np.stack([np.frombuffer(items[i]) for i in own])
                nodes, packed = pa.array(node[own]), pa.array([items[i] for i in own], pa.binary())
                for p in passes:
                    directions = np.random.default_rng((seed, width, p)).standard_normal((width, BITS))
                    keys = (x @ directions > 0) @ powers
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), p)), pa.array(keys), nodes, packed], ["pass", "bits", "node", "item"])

    return vectors.select("node", "item").mapInArrow(work, "pass long, bits long, node long, item binary")


def _cosines(a: list[bytes], b: list[bytes], threshold: float) -> np.ndarray:
    """Which unit vectors are at least ``threshold`` alike; other lengths never are."""
    linked = np.zeros((len(a), len(b)), bool)
    left, right = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    for width in np.intersect1d(left, right).tolist():
        i, j = np.flatnonzero(left == width), np.flatnonzero(right == width)
        x, y = np.frombuffer(b"".join(a[k] for k in i)).reshape(len(i), -1), np.frombuffer(b"".join(b[k] for k in j)).reshape(len(j), -1)
        linked[np.ix_(i, j)] = x @ y.T >= threshold
    return linked


def _windows(hashed: DataFrame, rows: int, threshold: float) -> DataFrame:
    """Links (node, peer) between neighbours in the order of each pass; ``hashed`` has about so many rows."""

    def links(ids: np.ndarray, order: np.ndarray, items: list[bytes]) -> pa.RecordBatch:
        pairs = []
        for at in range(0, len(items), WINDOW):
            # Each stretch of a window's length meets itself and the next one.
            linked = _cosines(items[at : at + WINDOW], items[at : at + 2 * WINDOW], threshold)
            a, b = np.nonzero(linked)
            a, b = a + at, b + at
            near = (b > a) & (b - a <= WINDOW) & (order[a] == order[b])
            pairs.append((a[near], b[near]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        peer = lowest_labels(len(items), a, b)
        own = np.flatnonzero(peer != np.arange(len(items)))
        return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[peer[own]])], ["node", "peer"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, ids, items = np.empty(0, np.int64), np.empty(0, np.int64), []
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                # The last window of the rows before comes along.
                order = np.r_[order[-WINDOW:], batch.column(0).to_numpy()]
                ids = np.r_[ids[-WINDOW:], batch.column(2).to_numpy()]
                items = [*items[-WINDOW:], *batch.column(3).to_pylist()]
                yield links(ids, order, items)

    # Windows end where a partition does, so each holds many of them.
    parts = min(int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // (64 * WINDOW))
    ordered = hashed.repartitionByRange(parts, "pass", "bits", "node").sortWithinPartitions("pass", "bits", "node")
    return ordered.mapInArrow(work, "node long, peer long")


def _grouped(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """The component of every node that has links."""
    n = nodes.count()
    passes = range(passes_needed(n, threshold))
    grouped, before = None, 0
    while True:
        found = _windows(_hashes(nodes, passes, seed), n * len(passes), threshold)
        if grouped is not None:
            found = found.union(grouped.select("node", "component"))
        grouped = materialize(components(found, "vector-links"), "vector-components")
        # Links that hold the components together.
        united = grouped.where("node <> component").count()
        if passes.start and united - before <= MISSED * united:
            return grouped
        passes, before = range(passes.stop, 2 * passes.stop), united


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector: str = "embedding", seed: int = 11) -> DataFrame:
    """The id, n_links, component_id and ``kept`` of every vector.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest id that links lead to; the
    vector with that id is kept.
    """
    x = F.col("x")
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v))
    read = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("x"))
    whole = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    top = F.array_max(F.transform(x, F.abs))
    # Scaled by the largest component first, so that squares neither vanish nor overflow.
    usable = F.when(whole & (top > 0), F.transform(x, lambda v: v / top))
    read = read.withColumn("x", usable).withColumn("norm", norm).select("id", F.transform("x", lambda v: v / F.col("norm")).alias("x"))
    read = materialize(read, "unit-vectors")
    classes = read.where("x IS NOT NULL").groupBy("x").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [np.asarray(v, float).tobytes() for v in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(1), b.column(2), b.column(3), pa.array(rows, pa.binary())], ["node", "copies", "first", "item"])

    numbered = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    id_type = read.schema["id"].dataType.simpleString()
    nodes = materialize(
        numbered.select("x", "node", "copies", "first").mapInArrow(packed, f"node long, copies long, first {id_type}, item binary"), "vector-items"
    )
    grouped = _grouped(nodes, threshold, seed)
    members = nodes.join(grouped, "node").select(F.col("component").alias("group"), "node", "copies", "item")
    sizes = grouped.groupBy(F.col("component").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    links = compare_members(members, sizes, lambda a, b: _cosines(a, b, threshold)).groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "first").join(grouped, "node")
    named = with_lowest(named, "component", "first", "component_id").select("node", "component_id")
    result = (
        numbered.join(links, "node", "left")
        .join(named, "node", "left")
        .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "first").alias("component_id"))
    )
    joined = read.join(materialize(result, "vector-results"), "x", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
