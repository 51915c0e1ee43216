"""Audit stamps carried by every hub, link and satellite row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LOAD_SRC = "s3"
LOAD_SRC_WIDTH = 20


def load_dt_column(load_dt: dt.datetime | str | Column | None = None) -> Column:
    """The load time as a TIMESTAMP_NTZ column.

    ``None`` means the time the statement starts: Spark evaluates
    ``localtimestamp()`` once per query, so every row of one run carries the
    same value and repeated rows stay identical after stamping.
    """
    if load_dt is None:
        return F.localtimestamp()
    if isinstance(load_dt, Column):
        return load_dt.cast("timestamp_ntz")
    if isinstance(load_dt, dt.datetime):
        load_dt = load_dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(load_dt)).cast("timestamp_ntz")


def audit_columns(
    df: DataFrame,
    load_src: str = DEFAULT_LOAD_SRC,
    load_dt: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Append ``load_dt`` and ``load_src`` to every row."""
    if len(load_src) > LOAD_SRC_WIDTH:
        raise ValueError(f"load_src is longer than {LOAD_SRC_WIDTH} characters: {load_src!r}")
    return df.withColumns({"load_dt": load_dt_column(load_dt), "load_src": F.lit(load_src)})
