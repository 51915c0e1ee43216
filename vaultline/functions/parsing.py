"""Typing of raw CSV text fields.

Raw log lines carry every field as text.  These expressions decide what counts
as a missing value, read ids as exact 64-bit integers and check timestamps,
without any Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens, compared after trimming white space (case as written).
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# White space as Python's str.strip() sees it, as a Java regex class.
_WS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?\z"
_LEADING_INT = r"^([+-]?[0-9]+)"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def is_missing(c: Column | str) -> Column:
    """True for NULL and for text that is a missing-value token after trimming."""
    x = _col(c)
    return x.isNull() | strip_ws(x).isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """NULL for a missing value; any other text unchanged and untrimmed."""
    x = _col(c)
    return F.when(~is_missing(x), x)


def parse_integral(c: Column | str) -> tuple[Column, Column]:
    """An exact BIGINT from text, and whether the text is acceptable.

    Accepted: a missing value (giving NULL), or optionally signed digits,
    optionally followed by ``.`` and zeros, after trimming.  ``9007199254740993``
    stays exact; ``12.5``, ``1e3``, letters and values outside the 64-bit range
    are not accepted and give NULL.
    """
    x = _col(c)
    t = strip_ws(x)
    shaped = t.rlike(_INTEGRAL)
    value = F.when(~is_missing(x) & shaped, F.regexp_extract(t, _LEADING_INT, 1).try_cast("long"))
    valid = is_missing(x) | value.isNotNull()
    return value, valid


def parse_datetime(c: Column | str) -> tuple[Column, Column]:
    """A TIMESTAMP_NTZ from ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text, and its validity.

    The text must have that exact shape and name a real calendar time; a
    missing value is NULL and counts as not valid.
    """
    x = _col(c)
    value = F.when(x.rlike(_DATETIME), x.try_cast("timestamp_ntz"))
    return value, value.isNotNull()
