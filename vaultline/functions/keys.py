"""Deterministic 64-bit hash keys for hubs and links.

A key is computed from the ordered tuple of its parts.  Each part is written as
text, with ``\\`` and ``|`` escaped and NULL written as ``\\N``; the parts are
joined with ``|`` and hashed with MD5.  The first 16 hex digits of the digest,
with the top bit cleared, form a positive BIGINT.  The encoding keeps
``(1, NULL)`` apart from ``(NULL, 1)`` and ``(1, 23)`` apart from ``(12, 3)``,
and the value does not depend on integer width, partitioning or machine.

With 63 bits the chance of any collision among 10^9 keys is about 5%, so loads
run a uniqueness check on the keys they write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"
SEPARATOR = "|"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_parts(*cols: Column | str) -> Column:
    """The escaped, ``|``-joined text that the key hashes."""
    parts = []
    for c in cols:
        text = _as_column(c).cast("string")
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        text = F.replace(text, F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
        parts.append(F.coalesce(text, F.lit(NULL_MARK)))
    return F.concat_ws(SEPARATOR, *parts)


def hash_key(*cols: Column | str) -> Column:
    """A positive 63-bit key of the ordered parts; never NULL."""
    if not cols:
        raise ValueError("hash_key needs at least one column")
    digest = F.md5(encode_parts(*cols))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(0x7FFFFFFF))
    low = F.conv(F.substring(digest, 9, 8), 16, 10).cast("long")
    return F.shiftleft(high, 32).bitwiseOR(low)


def hash_key_sql(*parts: str) -> str:
    """The same key as DuckDB SQL over the given column expressions."""
    enc = ", ".join(
        f"coalesce(replace(replace(cast({p} AS VARCHAR), '\\', '\\\\'), '|', '\\|'), '\\N')" for p in parts
    )
    digest = f"md5(concat_ws('|', {enc}))"
    return (
        f"((('0x' || substr({digest}, 1, 8))::BIGINT & 2147483647) << 32"
        f" | ('0x' || substr({digest}, 9, 8))::BIGINT)"
    )
