"""Mixing sources to target weights by entropy balancing.

Each source gets a share of the words the mix takes.  Within a source, the
document rates are those closest in entropy to taking every document once that
give the source its words and take no document more than ``most`` times.  They
have the form ``min(most, exp(tilt * size))`` with one tilt per source, the root
of a convex dual problem.  Newton steps, kept inside a shrinking bracket, solve
it for all sources together, on the number of documents of each (source, size).

Rates become whole copies by ordered sampling: every document gets the whole
part of its rate, and those with the smallest ratio of a fixed random number to
the remaining part get one copy more, until the source has its words.

Null sources form a source of their own, which is sorted last.  Null and empty
texts have size 0 and take no words.  Repeated rows are documents of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.texts import key_of, word_count
from vaultline.operators.ranking import global_row_number
from vaultline.session import materialize

#: Newton steps between two looks at how far the sources are from their targets.
STEPS = 4
#: Bins per level of the search for the last document to take once more.
BINS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Columns source_key, source_size and target of every source.

    The targets sum to ``share`` of all sizes and follow the weights, given to
    the sources in turn by code point.  None is above ``most`` times its
    source's size: what is left over goes to the others by weight.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # "k..." keys sort before the null source's "n", and those by their source.
    ranked = global_row_number(sources, [F.asc("source_key")], "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
    ranked = materialize(ranked, "source-weights")
    cap = F.col("source_size") * most
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = ranked.agg(
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row.capped == capped or not row.open:
            break
        capped, level = row.capped, (total - row.fixed) / row.open
    target = F.least(cap.cast("double"), F.col("weight") * level)
    return ranked.select("source_key", "source_size", target.alias("target"))


def _solve_tilts(cells: DataFrame, targets: DataFrame, most: float, tolerance: float) -> DataFrame:
    """The tilt of every source, by safeguarded Newton steps on the dual."""
    shape = cells.groupBy("source_key").agg(
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"),
        (F.sum(F.col("size") * F.col("n")) / F.sum(F.when(F.col("size") > 0, F.col("n")))).alias("scale"),
    )
    ratio = F.col("target") / F.col("source_size")
    least = F.col("least") / F.col("scale")
    state = (
        targets.where("source_size > 0")
        .join(shape, "source_key")
        .withColumns({
            "low": F.when(ratio < 1, F.log(ratio) / least).otherwise(0.0),
            "high": F.when(ratio < 1, 0.0).otherwise(math.log(most) / least),
        })
        .withColumn("tilt", F.when(ratio >= most * (1 - 1e-12), F.col("high")).otherwise(F.lit(0.0)))
        .select("source_key", "target", "scale", "low", "high", "tilt", F.lit(1.0).alias("gap"))
    )
    before = math.inf
    while True:
        for _ in range(STEPS):
            state = _newton_step(cells, state, most)
        state = materialize(state, "mix-tilts")
        gap = state.agg(F.max("gap")).first()[0] or 0.0
        width = state.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 0.0
        if gap <= tolerance or width >= before:
            return state.select("source_key", "scale", "tilt")
        before = width


def _newton_step(cells: DataFrame, state: DataFrame, most: float) -> DataFrame:
    z = F.col("size") / F.col("scale")
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * z, F.lit(700.0))))
    words = F.col("size") * F.col("n") * rate
    keys = ["source_key", "target", "scale", "low", "high", "tilt"]
    sums = cells.where("size > 0").join(state, "source_key").groupBy(*keys).agg(
        F.sum(words).alias("taken"), F.sum(F.when(rate < most, words * z).otherwise(0.0)).alias("slope")
    )
    excess = F.col("taken") - F.col("target")
    low = F.when(excess <= 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(excess >= 0, F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - F.try_divide(excess, F.col("slope"))
    inside = newton.isNotNull() & (newton >= low) & (newton <= high)
    step = F.when(excess == 0, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
    return sums.select(
        "source_key", "target", "scale", low.alias("low"), high.alias("high"), step.alias("tilt"),
        (F.abs(excess) / F.col("target")).alias("gap"),
    )


def _last_bin(docs: DataFrame, wanted: DataFrame, bin_: Column) -> DataFrame:
    """Per source, the bin in which the running sum of sizes passes ``wanted``, and what is wanted of it."""
    sums = docs.groupBy("source_key", bin_.alias("bin")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source_key").orderBy("bin")
    running = sums.withColumn("upto", F.sum("words").over(upto)).join(wanted, "source_key")
    passed = running.where(F.col("upto") > F.col("wanted"))
    return passed.groupBy("source_key").agg(
        F.min("bin").alias("bin"), F.min_by(F.col("wanted") - F.col("upto") + F.col("words"), "bin").alias("wanted"),
        F.min_by("words", "bin").alias("words"),
    )


def _drawn(rows: DataFrame, id_col: str, most: float) -> DataFrame:
    """Adds whole, the sure copies, and the place in line for one more: order, and its bins (null: none)."""
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(700.0))))
    draw = F.pmod(F.xxhash64(id_col, "source_key", "size"), F.lit(1 << 40)) / float(1 << 40)
    ratio = draw / F.col("part")
    return (
        rows.withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("whole", F.floor("rate").cast("long"))
        .withColumn("part", F.col("rate") - F.col("whole"))
        .withColumn("order", F.when(F.col("part") > 0, ratio / (1 + ratio) * BINS))
        .withColumn("coarse", F.floor("order"))
        .withColumn("fine", F.floor((F.col("order") - F.col("coarse")) * BINS))
    )


def fit_mix(sized: DataFrame, id_col: str, weights: tuple[float, ...], share: float, most: float, tolerance: float) -> DataFrame:
    """What decides the copies, a row per source: sizes, target, tilt and the end of the line."""
    targets = materialize(source_targets(sized, weights, share, most), "source-targets")
    cells = materialize(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")), "size-cells")
    sources = materialize(targets.join(_solve_tilts(cells, targets, most, tolerance), "source_key", "left"), "source-tilts")
    rated = _drawn(sized.join(sources, "source_key"), id_col, most)
    rated = materialize(rated.select("source_key", "size", "target", "whole", "coarse", "fine"), "document-rates")
    wanted = rated.groupBy("source_key").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("wanted"))
    partly = rated.where(F.col("coarse").isNotNull() & (F.col("size") > 0))
    first = materialize(_last_bin(partly, wanted, F.col("coarse")).withColumnRenamed("bin", "at"), "mix-bins")
    close = partly.join(first.select("source_key", "at"), "source_key").where("coarse = at")
    second = _last_bin(close, first.select("source_key", "wanted"), F.col("fine"))
    # The bin in which the words run out is taken if that comes nearer to the target.
    cut = F.col("bin") + F.when(F.col("wanted") * 2 >= F.col("words"), 1).otherwise(0)
    bounds = first.select("source_key", "at").join(second, "source_key").select("source_key", "at", cut.alias("cut"))
    return materialize(sources.join(bounds, "source_key", "left"), "source-mix")


def _copies(rows: DataFrame, mix: DataFrame, id_col: str, most: float) -> DataFrame:
    more = F.expr("at IS NULL OR coarse < at OR (coarse = at AND fine < cut)")
    copies = F.col("whole") + F.when(F.col("coarse").isNotNull() & more, 1).otherwise(0)
    return _drawn(rows.join(mix, "source_key"), id_col, most).withColumn("copies", copies.cast("long"))


def _sized(docs: DataFrame, id_col: str, source: str, text: str, *more: Column) -> DataFrame:
    return docs.select(F.col(id_col), key_of(F.col(source)).alias("source_key"), word_count(F.col(text)).alias("size"), *more)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", source: str = "source", text: str = "text", tolerance: float = 1e-3,
) -> DataFrame:
    """Copies of every document for a mix with the given source weights.

    Returns the id, size, source_size, target (of the document's source) and
    copies, one row per row of ``docs``.  Reruns give the same copies.
    """
    sized = materialize(_sized(docs, id_col, source, text), "document-sizes")
    mix = fit_mix(sized, id_col, weights, share, most, tolerance)
    return _copies(sized, mix, id_col, most).select(id_col, "size", "source_size", "target", "copies")


def take_mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", source: str = "source", text: str = "text", tolerance: float = 1e-3,
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Copies are decided where the rows are read, so texts are never shuffled.
    """
    sized = materialize(_sized(docs, id_col, source, text), "document-sizes")
    mix = fit_mix(sized, id_col, weights, share, most, tolerance)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    taken = _copies(_sized(docs, id_col, source, text, whole), mix, id_col, most).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
