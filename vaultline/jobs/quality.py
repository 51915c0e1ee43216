"""Integrity checks, raw-line typing and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.parsing import missing_to_null as to_null
from vaultline.functions.parsing import parse_integral
from vaultline.operators import quality
from vaultline.plans import staging
from vaultline.plans.storage import Warehouse
from vaultline.sources.tables import read_table

LINE_FIELDS = ["group_id", "user_id", "user_id_from", "event", "datetime"]

# A raw field is missing when NULL or, trimmed of white space, one of these tokens.
_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
# Python-style white space, as a regex class for DuckDB.
_WS = "[\\s\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {_trim_sql(c)} IN {_MISSING})"


MISSING_TO_NULL_SQL = (
    "SELECT object_key, line_no, "
    + ", ".join(f"CASE WHEN {_missing_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in LINE_FIELDS)
    + " FROM group_log_file"
)

NULLABLE_INT_SQL = f"""
WITH t AS (SELECT object_key, line_no, user_id_from AS raw, {_trim_sql('user_id_from')} AS s,
                  {_missing_sql('user_id_from')} AS missing FROM group_log_file)
SELECT object_key, line_no, raw,
       CASE WHEN NOT missing AND regexp_full_match(s, '[+-]?[0-9]+(\\.0*)?')
            THEN TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS value,
       missing OR (regexp_full_match(s, '[+-]?[0-9]+(\\.0*)?')
                   AND TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL) AS valid
FROM t"""

CHECK_MAX_LENGTH_SQL = """
SELECT object_key, line_no, 'event' AS field, length(event) AS n_chars
FROM group_log_file WHERE length(event) > 10"""

CHECK_PRIMARY_KEY_SQL = """
SELECT hk_l_user_message, count(*) AS n_rows FROM l_user_message
GROUP BY hk_l_user_message HAVING count(*) > 1 OR hk_l_user_message IS NULL"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT 'l_user_message' AS child_table, hk_l_user_message AS child_key, 'hk_user_id' AS fk_column,
       hk_user_id AS fk_value
FROM l_user_message WHERE hk_user_id IS NOT NULL AND hk_user_id NOT IN (SELECT hk_user_id FROM h_users WHERE hk_user_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'l_user_message', hk_l_user_message, 'hk_message_id', hk_message_id
FROM l_user_message WHERE hk_message_id IS NOT NULL AND hk_message_id NOT IN (SELECT hk_message_id FROM h_dialogs WHERE hk_message_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'l_groups_dialogs', hk_l_groups_dialogs, 'hk_group_id', hk_group_id
FROM l_groups_dialogs WHERE hk_group_id IS NOT NULL AND hk_group_id NOT IN (SELECT hk_group_id FROM h_groups WHERE hk_group_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'l_groups_dialogs', hk_l_groups_dialogs, 'hk_message_id', hk_message_id
FROM l_groups_dialogs WHERE hk_message_id IS NOT NULL AND hk_message_id NOT IN (SELECT hk_message_id FROM h_dialogs WHERE hk_message_id IS NOT NULL)"""

LINK_DUPLICATE_REPAIR_SQL = """
SELECT hk_l_user_message, hk_user_id, hk_message_id, load_dt, load_src FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_l_user_message
                                 ORDER BY load_dt, hk_user_id, hk_message_id, load_src) AS r
    FROM l_user_message) WHERE r = 1"""


# Typing of raw lines in plain SQL, by the same rules as the staging load.


def _int(c: str) -> str:
    return (
        f"CASE WHEN NOT {_missing_sql(c)} AND regexp_full_match({_trim_sql(c)}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({_trim_sql(c)}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


TYPED_LINES_SQL = f"""
typed AS (
    SELECT object_key, line_no, gv AS group_id, uv AS user_id, fv AS user_id_from,
           CASE WHEN eok THEN event END AS event, dv AS datetime,
           CASE WHEN gv IS NULL THEN 'group_id' WHEN uv IS NULL THEN 'user_id'
                WHEN NOT fmiss AND fv IS NULL THEN 'user_id_from' WHEN NOT eok THEN 'event'
                WHEN dv IS NULL THEN 'datetime' END AS bad_field
    FROM (
        SELECT object_key, line_no, event,
               {_int('group_id')} AS gv, {_int('user_id')} AS uv, {_int('user_id_from')} AS fv,
               {_missing_sql('user_id_from')} AS fmiss,
               NOT {_missing_sql('event')} AND length(event) <= 10 AS eok,
               CASE WHEN regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                    THEN TRY_CAST(datetime AS TIMESTAMP) END AS dv
        FROM group_log_file))"""

CHECK_NOT_NULL_SQL = "WITH" + TYPED_LINES_SQL + """,
staged AS (SELECT * FROM typed WHERE bad_field IS NULL)
SELECT s.group_id, s.user_id, s.event, s.datetime,
       CASE WHEN u.hk_user_id IS NULL AND g.hk_group_id IS NULL THEN 'both'
            WHEN u.hk_user_id IS NULL THEN 'hk_user_id' ELSE 'hk_group_id' END AS missing
FROM staged s LEFT JOIN h_users u ON s.user_id = u.user_id LEFT JOIN h_groups g ON s.group_id = g.group_id
WHERE u.hk_user_id IS NULL OR g.hk_group_id IS NULL"""


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw file lines typed as staging types them, with ``bad_field``."""
    return staging.type_lines(read_table(spark, data_dir, "group_log_file"))


def staged_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted lines of the raw file table as staging rows."""
    return staging.accepted(typed_lines(spark, data_dir))


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line fields with every missing-value token turned into NULL."""
    lines = read_table(spark, data_dir, "group_log_file")
    return lines.select("object_key", "line_no", *[to_null(c).alias(c) for c in LINE_FIELDS])


def nullable_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw inviter field as an exact nullable BIGINT, flagging non-integral text."""
    lines = read_table(spark, data_dir, "group_log_file")
    value, valid = parse_integral("user_id_from")
    return lines.select("object_key", "line_no", F.col("user_id_from").alias("raw"), value.alias("value"), valid.alias("valid"))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose event text exceeds the declared width of 10 characters."""
    lines = read_table(spark, data_dir, "group_log_file")
    return quality.check_max_length(lines, {"event": staging.EVENT_WIDTH}).select(
        "object_key", "line_no", "field", "n_chars"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged file lines whose user or group would have no hub key in the link."""
    from vaultline.operators.vault_joins import hub_lookup

    staged = staged_file_lines(spark, data_dir)
    resolved = hub_lookup(staged, read_table(spark, data_dir, "h_users"), read_table(spark, data_dir, "h_groups"))
    return quality.missing_hub_keys(resolved).select("group_id", "user_id", "event", "datetime", "missing")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-message link keys that are NULL or occur more than once."""
    return quality.check_primary_key(read_table(spark, data_dir, "l_user_message"), "hk_l_user_message")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-link rows whose hub keys point at no hub row."""
    um = read_table(spark, data_dir, "l_user_message")
    gd = read_table(spark, data_dir, "l_groups_dialogs")
    hu = read_table(spark, data_dir, "h_users")
    hg = read_table(spark, data_dir, "h_groups")
    hd = read_table(spark, data_dir, "h_dialogs")
    refs = [
        ("l_user_message", um, "hk_l_user_message", "hk_user_id", hu),
        ("l_user_message", um, "hk_l_user_message", "hk_message_id", hd),
        ("l_groups_dialogs", gd, "hk_l_groups_dialogs", "hk_group_id", hg),
        ("l_groups_dialogs", gd, "hk_l_groups_dialogs", "hk_message_id", hd),
    ]
    parts = [
        quality.check_foreign_key(child.select(key, col), parent, col).select(
            F.lit(table).alias("child_table"),
            F.col(key).alias("child_key"),
            F.lit(col).alias("fk_column"),
            F.col(col).alias("fk_value"),
        )
        for table, child, key, col, parent in refs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def repaired_user_message(l_user_message: DataFrame) -> DataFrame:
    """One row per link key: the row of its earliest load.

    An aggregation rather than a window, so a key with very many copies is
    pre-reduced on the map side instead of sorted whole in one task.
    """
    order = F.struct("load_dt", "hk_user_id", "hk_message_id", "load_src")
    first = l_user_message.groupBy("hk_l_user_message").agg(F.min(order).alias("_r"))
    return first.select("hk_l_user_message", "_r.hk_user_id", "_r.hk_message_id", "_r.load_dt", "_r.load_src")


def link_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows a repeated load added to the user-message link and store the repaired link."""
    wh = Warehouse.fresh(spark, "link_duplicate_repair")
    wh.recreate(
        "l_user_message",
        "hk_l_user_message BIGINT, hk_user_id BIGINT, hk_message_id BIGINT, load_dt TIMESTAMP_NTZ, load_src STRING",
        bucket_by=("hk_l_user_message",),
        sort_by=("hk_l_user_message",),
    )
    repaired = repaired_user_message(read_table(spark, data_dir, "l_user_message"))
    wh.insert("l_user_message", repaired)
    return wh.table("l_user_message")
