"""Column expressions used across the vault: keys, audit stamps, dates, ratios, parsing."""

from vaultline.functions.arithmetic import ratio
from vaultline.functions.audit import audit_columns
from vaultline.functions.calendar import calendar_bucket, timestamp_to_date
from vaultline.functions.keys import hash_key
from vaultline.functions.parsing import (
    MISSING_TOKENS,
    is_missing,
    missing_to_null,
    parse_datetime,
    parse_integral,
    strip_ws,
)

__all__ = [
    "MISSING_TOKENS",
    "audit_columns",
    "calendar_bucket",
    "hash_key",
    "is_missing",
    "missing_to_null",
    "parse_datetime",
    "parse_integral",
    "ratio",
    "strip_ws",
    "timestamp_to_date",
]
