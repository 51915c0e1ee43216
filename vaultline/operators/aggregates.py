"""Distinct pairs and exact distinct counts.

Exact distinct counts are planned by Spark as two aggregation phases: rows are
first reduced to distinct (group, value) pairs, hashed on the pair, and only
then counted per group.  A group holding a large share of the rows is thereby
spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct combination of ``keys``; NULL is a value of its own."""
    return df.select(*keys).distinct()


def count_distinct_by(df: DataFrame, by: str, col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` per ``by`` (a NULL ``by`` forms one group)."""
    return df.groupBy(by).agg(F.count_distinct(col).alias(name))


def side_by_side(single_rows: list[DataFrame]) -> DataFrame:
    """Put one-row aggregates next to each other as one row, without a cross join.

    Each input is padded with NULL columns for the others, the rows are
    unioned, and a final ``max`` per column folds them into one row.
    """
    names = [c for df in single_rows for c in df.columns]
    padded = [
        df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(df.schema[n].dataType if n in df.columns else "long").alias(n) for n in names])
        for df in single_rows
    ]
    merged = padded[0]
    for p in padded[1:]:
        merged = merged.unionByName(p)
    return merged.agg(*[F.max(n).alias(n) for n in names])
