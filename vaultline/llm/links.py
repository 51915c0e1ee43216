"""Comparing the members of groups with each other, and following links to components.

Groups can have any size.  A large one is cut into blocks, and each pair of
blocks is compared by itself, so no task ever holds more than two blocks.
Comparisons leave the tasks as one row for each member, never as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize

#: Members in a block.
BLOCK = 256
#: Parts that the rows of one key are dealt into.
PARTS = 64

#: From the items of two blocks to a matrix that tells which of them are linked.
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` things, the lowest that the links (a, b) lead to."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns (integers), across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if last is not None and not np.array_equal(last, values[0]):
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *cuts.tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:]):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
        last = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def compare_members(members: DataFrame, sizes: DataFrame, compare: Compare) -> DataFrame:
    """Compare all members of each group.

    ``members`` has group, node and copies (integers) and item (binary);
    ``sizes`` has group and n, its number of members, and only its groups are
    compared.  Returns rows of node, peer (a node it is linked with, directly or
    through others, or itself) and links (copies of the nodes linked directly),
    to be summed up by node.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    spread = (
        members.join(sizes.select("group", "n"), "group")
        .select("group", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"), "node", "copies", "item")
        .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "item")
    )
    keys = ["group", "i", "j"]
    dealt = spread.repartition(*keys).sortWithinPartitions(*keys)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, len(keys)):
            j, own, node, copies = (run.column(i).to_numpy() for i in (2, 3, 4, 5))
            items = run.column(6).to_pylist()
            right = np.flatnonzero(own == j)
            within = run.column(1)[0].as_py() == j[0]
            left = right if within else np.flatnonzero(own != j)
            if not len(left) or not len(right):
                continue
            linked = compare([items[k] for k in left], [items[k] for k in right])
            if within:
                np.fill_diagonal(linked, False)
            a, b = np.nonzero(linked)
            links = np.zeros(len(node), np.int64)
            links[left] += linked @ copies[right]
            if not within:
                links[right] += linked.T @ copies[left]
            peer = lowest_labels(len(node), left[a], right[b])
            kept = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(node[peer[kept]]), pa.array(links[kept])], ["node", "peer", "links"])

    return dealt.mapInArrow(work, "node long, peer long, links long")


def with_lowest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the lowest ``value`` among those of the same ``key``, as column ``name``.

    Each key's rows are dealt into parts by their value, so a key with a large
    share of them fills no task.
    """
    part = F.pmod(F.xxhash64(value), F.lit(PARTS)).alias("part")
    lowest = rows.groupBy(key, part).agg(F.min(value).alias(name))
    lowest = lowest.groupBy(key).agg(F.min(name).alias(name), F.collect_list("part").alias("parts"))
    lowest = lowest.select(key, name, F.explode("parts").alias("part"))
    return rows.select("*", part).join(lowest, [key, "part"]).drop("part")


def components(edges: DataFrame, name: str) -> DataFrame:
    """The node and component (its lowest node) of every node of ``edges`` (node, peer).

    Alternates two steps that tie each node's neighbours to the lowest of them,
    first the higher neighbours and then the lower ones, until every component
    is a star.  The number of rounds grows with the logarithm of its size, and
    each round reads what the one before stored.
    """
    high, low = F.greatest("node", "peer"), F.least("node", "peer")
    tied = edges.where("node <> peer").select(high.alias("a"), low.alias("b")).distinct()
    before = None
    while True:
        tied = materialize(tied, name)
        now = tied.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = tied.union(tied.select("b", "a"))
        tied = with_lowest(both, "a", "b", "m").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # The lowest neighbour is tied to the node itself, the others to the lowest.
        lower = with_lowest(tied, "a", "b", "m")
        tied = lower.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct()
    centres = tied.select(F.col("b").alias("node")).distinct()
    return tied.toDF("node", "component").union(centres.select("node", F.col("node").alias("component")))
