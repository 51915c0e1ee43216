"""Ordering, top-n and global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.session import materialize


def oldest_groups(h_groups: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest registered groups, ranked 1..n.

    Undated groups sort after every dated one and ties go to the smaller
    ``group_id``, so the cohort is the same on every engine and every run.
    Spark plans the order-by-limit as a per-partition top-n and a final merge.
    """
    order = [F.asc_nulls_last("registration_dt"), F.asc("group_id")]
    top = h_groups.select("hk_group_id", "group_id", "registration_dt").orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def bottom_n(df: DataFrame, metric: str, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``metric``, ties to the smaller ``key``, ranked."""
    order = [F.asc(metric), F.asc(key)]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def sort_desc(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Full descending sort on ``metric`` (NULLs last), ties by ``key``; no limit."""
    return df.orderBy(F.desc_nulls_last(metric), F.asc(key))


def ranged_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, stored, with each row's place.

    Adds ``_part`` (the range partition, rising with the order) and ``_seq``
    (rising inside the partition).  Range boundaries come from sampling, so a
    second evaluation could cut the rows elsewhere; storing them once makes
    every later step read the same cut.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return materialize(ranged.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}), name)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, without a one-partition window.

    Rows are cut into stored range partitions; the row count of every partition
    (one small row per partition, so the broadcast is bounded by the partition
    count) gives each partition its offset.  ``order`` must be a total order
    (end with a unique key), which also makes the numbering the same on every
    run.
    """
    tagged = ranged_rows(df, order, "row-numbers")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long")
    return numbered.withColumn(name, pos).drop("_part", "_seq", "_first", "_offset")
