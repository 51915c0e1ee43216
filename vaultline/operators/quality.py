"""Integrity checks that return their violations.

Parquet tables accept NOT NULL, PRIMARY KEY and REFERENCES declarations
without enforcing them, so each declared constraint becomes a job that
returns the offending rows; loads run them before writing and refuse to write
when any is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A declared constraint does not hold on rows about to be written."""


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def missing_hub_keys(resolved: DataFrame) -> DataFrame:
    """Resolved log rows whose user or group found no hub row, with which key is missing."""
    u, g = F.col("hk_user_id").isNull(), F.col("hk_group_id").isNull()
    missing = F.when(u & g, "both").when(u, "hk_user_id").when(g, "hk_group_id")
    return resolved.where(u | g).withColumn("missing", missing)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with ``n_rows``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``child_col`` has no parent row."""
    parent_col = parent_col or child_col
    keys = parent.select(F.col(parent_col).alias("_fk")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_fk"), "left_anti")


def check_max_length(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Rows with a string longer than its declared width, in code points; NULL passes.

    One output row per offending (row, field) with ``field`` and ``n_chars``.
    """
    parts = [
        df.where(F.length(c) > w).withColumns({"field": F.lit(c), "n_chars": F.length(c).cast("long")})
        for c, w in widths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_collisions(link: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """Key values carried by more than one distinct combination of ``parts``."""
    distinct = link.select(key, *parts).distinct()
    return distinct.groupBy(key).agg(F.count(F.lit(1)).alias("n_pairs")).where("n_pairs > 1")


def require_none(violations: DataFrame, what: str) -> None:
    """Raise IntegrityError when ``violations`` has a row."""
    if not violations.isEmpty():
        sample = [r.asDict() for r in violations.limit(3).collect()]
        raise IntegrityError(f"{what}: violations found, for example {sample}")
