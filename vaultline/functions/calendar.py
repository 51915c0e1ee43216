"""Calendar helpers for partition layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_date(ts: Column | str) -> Column:
    """The calendar date of a zone-less timestamp, with no time zone shift."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c.cast("timestamp_ntz"))


def _date_col(d: Column | str | dt.date) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, dt.date):
        return F.lit(d.isoformat()).cast("date")
    return F.lit(d).cast("date")


def calendar_bucket(d: Column | str, as_of: Column | str | dt.date, months: int = 3, years: int = 2) -> Column:
    """A day, month or year bucket for date ``d`` by its age at ``as_of``.

    The first day of ``d``'s year when ``as_of``'s year is at least ``years``
    above ``d``'s; else the first day of ``d``'s month when the month lies at
    least ``months`` calendar months before ``as_of``'s; else ``d`` itself.
    """
    day = F.col(d) if isinstance(d, str) else d
    ref = _date_col(as_of)
    year_gap = F.year(ref) - F.year(day)
    month_gap = (F.year(ref) * 12 + F.month(ref)) - (F.year(day) * 12 + F.month(day))
    return (
        F.when(year_gap >= years, F.trunc(day, "year"))
        .when(month_gap >= months, F.trunc(day, "month"))
        .otherwise(day)
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, with no time zone shift."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + secs * 1_000_000 + micros


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp (fractions dropped)."""
    return F.floor(epoch_micros(ts) / 1_000_000).cast("long")
