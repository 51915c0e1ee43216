"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("group_log", "group_log_file", "group_log_archive", "h_users", "h_groups", "h_dialogs", "l_groups_dialogs", "l_user_message")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> list[tuple]:
    """Spark's rows equal DuckDB's as a multiset (or as a sequence when ``ordered``)."""
    got_cols = df.columns
    exp_cols, exp = duckdb_rows(data_dir, sql)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in exp]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), (g, e)
    return got
