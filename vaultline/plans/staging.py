"""Typing raw log lines into staging rows, and setting rejected lines aside.

A line is rejected when its group_id, user_id, event or datetime is missing
or invalid, when a present user_id_from is not an integer, or when its event
is longer than the staging width of 10 characters.  Ids are exact 64-bit
integers (``123.0`` is accepted, ``12.5`` is not); event text is kept as
written; datetimes must read ``YYYY-MM-DD HH:MM:SS`` with up to six fraction
digits and be a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.parsing import is_missing, parse_datetime, parse_integral

LOG_FIELDS = ["group_id", "user_id", "user_id_from", "event", "datetime"]
EVENT_WIDTH = 10


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and ``bad_field`` (NULL when accepted) for raw text lines.

    ``lines`` has the five fields as text plus any key columns, which are kept.
    ``bad_field`` names the first failing field in the order group_id,
    user_id, user_id_from, event, datetime.
    """
    gid, gid_ok = parse_integral("group_id")
    uid, uid_ok = parse_integral("user_id")
    inviter, inviter_ok = parse_integral("user_id_from")
    ts, ts_ok = parse_datetime("datetime")
    gid_ok = gid_ok & gid.isNotNull()
    uid_ok = uid_ok & uid.isNotNull()
    event_ok = ~is_missing("event") & (F.length("event") <= EVENT_WIDTH)
    bad = (
        F.when(~gid_ok, "group_id")
        .when(~uid_ok, "user_id")
        .when(~inviter_ok, "user_id_from")
        .when(~event_ok, "event")
        .when(~ts_ok, "datetime")
    )
    keep = [c for c in lines.columns if c not in LOG_FIELDS]
    return lines.select(
        *keep,
        gid.alias("group_id"),
        uid.alias("user_id"),
        inviter.alias("user_id_from"),
        F.when(event_ok, F.col("event")).alias("event"),
        ts.alias("datetime"),
        bad.alias("bad_field"),
    )


def accepted(typed: DataFrame) -> DataFrame:
    """Staging rows: the accepted lines' five typed fields."""
    return typed.where(F.col("bad_field").isNull()).select(*LOG_FIELDS)


def rejected(typed: DataFrame) -> DataFrame:
    """Rejected lines with their object, line number and reason."""
    return typed.where(F.col("bad_field").isNotNull()).select(
        "object_key", "line_no", F.col("bad_field").alias("reason")
    )


def staged_from_lines(lines: DataFrame) -> DataFrame:
    """The accepted, typed lines of a raw-line table."""
    return accepted(type_lines(lines))
