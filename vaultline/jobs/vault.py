"""Vault loads, lookups and the small column operations they are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import audit_columns as audit
from vaultline.functions import calendar_bucket as bucket
from vaultline.functions import ratio as safe_ratio
from vaultline.functions import timestamp_to_date as to_date
from vaultline.functions.keys import hash_key_sql
from vaultline.operators import aggregates, quality, ranking, vault_joins
from vaultline.plans import storage, vault_load
from vaultline.plans.storage import Warehouse
from vaultline.sources.tables import Vault, read_table

# The load time the vault jobs stamp: the day after the staged log ends.
VAULT_LOAD_DT = "2022-07-13 00:00:00"
# Reference date of the calendar buckets: the last day of the staged log.
CALENDAR_AS_OF = dt.date(2022, 7, 12)

_PAIR_HASH = hash_key_sql("u.hk_user_id", "g.hk_group_id")

HASH_KEY_SQL = f"""
SELECT DISTINCT u.hk_user_id, g.hk_group_id, {_PAIR_HASH} AS hk
FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id"""

LOAD_LINK_SQL = f"""
SELECT DISTINCT {_PAIR_HASH} AS hk_l_user_group_activity, u.hk_user_id, g.hk_group_id,
       TIMESTAMP '{VAULT_LOAD_DT}' AS load_dt, 's3' AS load_src
FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id"""

LOAD_SATELLITE_SQL = f"""
SELECT {_PAIR_HASH} AS hk_l_user_group_activity, l.user_id_from, l.event, l.datetime AS event_dt,
       TIMESTAMP '{VAULT_LOAD_DT}' AS load_dt, 's3' AS load_src
FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id"""

LINK_HISTORY_SQL = f"""
SELECT {_PAIR_HASH} AS hk_l_user_group_activity, u.hk_user_id, g.hk_group_id,
       l.user_id_from, l.event, l.datetime AS event_dt
FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id"""

HUB_LOOKUP_SQL = """
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, u.hk_user_id, g.hk_group_id
FROM group_log l LEFT JOIN h_users u ON l.user_id = u.user_id LEFT JOIN h_groups g ON l.group_id = g.group_id"""

LINK_LOOKUP_SQL = f"""
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, u.hk_user_id, g.hk_group_id,
       CASE WHEN u.hk_user_id IS NOT NULL AND g.hk_group_id IS NOT NULL THEN {_PAIR_HASH} END
           AS hk_l_user_group_activity
FROM group_log l LEFT JOIN h_users u ON l.user_id = u.user_id LEFT JOIN h_groups g ON l.group_id = g.group_id"""

COHORT_SEMI_JOIN_SQL = """
WITH cohort AS (SELECT hk_group_id, group_id FROM h_groups
                ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10)
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, c.hk_group_id
FROM group_log l JOIN cohort c ON l.group_id = c.group_id"""

LINK_TRAVERSE_SQL = """
SELECT d.hk_group_id, d.hk_message_id, m.hk_user_id
FROM l_groups_dialogs d LEFT JOIN l_user_message m ON d.hk_message_id = m.hk_message_id"""

DISTINCT_PAIRS_SQL = "SELECT DISTINCT user_id, group_id FROM group_log"

COUNT_DISTINCT_BY_SQL = "SELECT group_id, count(DISTINCT user_id) AS n_users FROM group_log GROUP BY group_id"

PROJECT_RENAME_SQL = "SELECT group_id, user_id, user_id_from, event, datetime AS event_dt FROM group_log"

FILTER_EVENT_SQL = "SELECT group_id, user_id, user_id_from, event, datetime FROM group_log WHERE event = 'add'"

TIMESTAMP_TO_DATE_SQL = "SELECT group_id, user_id, event, datetime, CAST(datetime AS DATE) AS event_date FROM group_log"

CALENDAR_BUCKET_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(datetime AS DATE) AS event_date FROM group_log WHERE datetime IS NOT NULL)
SELECT event_date,
       CASE WHEN year(DATE '{CALENDAR_AS_OF}') - year(event_date) >= 2 THEN date_trunc('year', event_date)
            WHEN (year(DATE '{CALENDAR_AS_OF}') * 12 + month(DATE '{CALENDAR_AS_OF}'))
                 - (year(event_date) * 12 + month(event_date)) >= 3 THEN date_trunc('month', event_date)
            ELSE event_date END::DATE AS bucket
FROM d"""

RATIO_SQL = """
SELECT group_id,
       count(*) FILTER (WHERE event = 'leave') AS n_leave,
       count(*) FILTER (WHERE event = 'add') AS n_add,
       CASE WHEN count(*) FILTER (WHERE event = 'add') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event = 'leave')::DOUBLE / count(*) FILTER (WHERE event = 'add') END
           AS leave_per_add
FROM group_log WHERE group_id IS NOT NULL GROUP BY group_id"""

LOADED_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM group_log"

HASH_COLLISION_CHECK_SQL = f"""
WITH link AS (
    SELECT DISTINCT {_PAIR_HASH} AS hk, u.hk_user_id, g.hk_group_id
    FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id)
SELECT hk AS hk_l_user_group_activity, count(*) AS n_pairs FROM link GROUP BY hk HAVING count(*) > 1"""

LOAD_RECONCILIATION_SQL = """
WITH r AS (
    SELECT l.*, u.hk_user_id, g.hk_group_id
    FROM group_log l LEFT JOIN h_users u ON l.user_id = u.user_id LEFT JOIN h_groups g ON l.group_id = g.group_id)
SELECT count(*) AS n_staged,
       count(*) FILTER (WHERE hk_user_id IS NULL OR hk_group_id IS NULL) AS n_unresolved,
       count(*) FILTER (WHERE hk_user_id IS NOT NULL AND hk_group_id IS NOT NULL) AS n_satellite,
       (SELECT count(*) FROM (SELECT DISTINCT hk_user_id, hk_group_id FROM r
                              WHERE hk_user_id IS NOT NULL AND hk_group_id IS NOT NULL)) AS n_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT hk_user_id, hk_group_id FROM r
                              WHERE hk_user_id IS NOT NULL AND hk_group_id IS NOT NULL)) AS n_link
FROM r"""

VAULT_INTEGRITY_REPORT_SQL = """
WITH r AS (
    SELECT l.event, u.hk_user_id, g.hk_group_id
    FROM group_log l JOIN h_users u ON l.user_id = u.user_id JOIN h_groups g ON l.group_id = g.group_id)
SELECT * FROM (VALUES ('link_pk', 0), ('link_user_not_null', 0), ('link_group_not_null', 0),
                      ('link_user_fk', 0), ('link_group_fk', 0), ('satellite_link_fk', 0)) t(check_name, n_violations)
UNION ALL
SELECT 'satellite_event_width', count(*) FILTER (WHERE length(event) > 10) FROM r"""

# Conversion of the 10 oldest groups on the vault's own tables (Spark SQL): everyone
# who joined or wrote is listed once per role, and one pass counts both roles.
VAULT_CONVERSION_STATEMENT = """
WITH oldest AS (
    SELECT hk_group_id FROM h_groups ORDER BY registration_dt NULLS LAST, group_id LIMIT 10
),
people AS (
    SELECT DISTINCT 'joiner' AS role, pair.hk_group_id, pair.hk_user_id
    FROM l_user_group_activity pair
    LEFT SEMI JOIN oldest USING (hk_group_id)
    LEFT SEMI JOIN (SELECT hk_l_user_group_activity FROM s_auth_history WHERE event = 'add') USING (hk_l_user_group_activity)
    UNION ALL
    SELECT DISTINCT 'author', posted.hk_group_id, author.hk_user_id
    FROM l_groups_dialogs posted
    LEFT SEMI JOIN oldest USING (hk_group_id)
    LEFT JOIN l_user_message author USING (hk_message_id)
),
counted AS (
    SELECT hk_group_id,
           count_if(role = 'joiner') AS cnt_added_users,
           CASE WHEN any(role = 'author') THEN count_if(role = 'author' AND hk_user_id IS NOT NULL) END AS cnt_users_in_group_with_messages
    FROM people GROUP BY hk_group_id
)
SELECT *, try_divide(CAST(cnt_users_in_group_with_messages AS DOUBLE), cnt_added_users) AS group_conversion
FROM counted WHERE cnt_added_users > 0
ORDER BY group_conversion DESC NULLS LAST, hk_group_id"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_log")


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link key of every distinct resolved (hk_user_id, hk_group_id) pair."""
    v = Vault.from_dir(spark, data_dir)
    pairs = vault_load.resolved_pairs(v.group_log, v.h_users, v.h_groups)
    return pairs.select("hk_user_id", "hk_group_id", vault_joins.link_key().alias("hk"))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row stamped with one load time (the statement's start) and ``'s3'``."""
    return audit(_log(spark, data_dir), "s3", None)


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of each staged event time."""
    log = _log(spark, data_dir)
    return log.select("group_id", "user_id", "event", "datetime", to_date("datetime").alias("event_date"))


def calendar_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month or year bucket of each distinct event day at the log's last day."""
    days = _log(spark, data_dir).select(to_date("datetime").alias("event_date")).where("event_date IS NOT NULL").distinct()
    return days.withColumn("bucket", bucket("event_date", CALENDAR_AS_OF))


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves per add of each group, NULL when the group has no add."""
    log = _log(spark, data_dir).where(F.col("group_id").isNotNull())
    counts = log.groupBy("group_id").agg(
        F.count_if(F.col("event") == "leave").alias("n_leave"),
        F.count_if(F.col("event") == "add").alias("n_add"),
    )
    return counts.withColumn("leave_per_add", safe_ratio("n_leave", "n_add"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The satellite's columns of the staged log, ``datetime`` renamed ``event_dt``."""
    return _log(spark, data_dir).select(
        "group_id", "user_id", "user_id_from", "event", F.col("datetime").alias("event_dt")
    )


def filter_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose event is exactly ``'add'``."""
    return _log(spark, data_dir).where(F.col("event") == "add")


def hub_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with their user and group hash keys (NULL where no hub row)."""
    v = Vault.from_dir(spark, data_dir)
    return vault_joins.hub_lookup(v.group_log, v.h_users, v.h_groups)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (user_id, group_id) of the staged log."""
    return aggregates.distinct_pairs(_log(spark, data_dir), ["user_id", "group_id"])


def count_distinct_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per group over all staged events."""
    return aggregates.count_distinct_by(_log(spark, data_dir), "group_id", "user_id", "n_users")


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the 10 oldest groups, with the group's hash key."""
    v = Vault.from_dir(spark, data_dir)
    return vault_joins.cohort_semi_join(v.group_log, ranking.oldest_groups(v.h_groups, 10))


def link_traverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group -> message -> author rows, authorless messages kept."""
    v = Vault.from_dir(spark, data_dir)
    return vault_joins.link_traverse(v.l_groups_dialogs, v.l_user_message)


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staging with the log, then count what staging holds."""
    wh = Warehouse.fresh(spark, "loaded_row_count")
    staged = storage.staging_refresh(wh, _log(spark, data_dir))
    return staged.agg(F.count(F.lit(1)).alias("n_rows"))


def _load(spark: SparkSession, data_dir: str, name: str):
    v = Vault.from_dir(spark, data_dir)
    wh = Warehouse.fresh(spark, name)
    return v, wh, vault_load.load_vault(wh, v.group_log, v.h_users, v.h_groups, VAULT_LOAD_DT)


def load_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user-group link from the staged log and return it read back."""
    v = Vault.from_dir(spark, data_dir)
    wh = Warehouse.fresh(spark, "load_link")
    return vault_load.load_link(wh, v.group_log, v.h_users, v.h_groups, VAULT_LOAD_DT)


def load_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load link and satellite; return the satellite read back."""
    _, _, loaded = _load(spark, data_dir, "load_satellite")
    return loaded.satellite()


def link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row with its hub keys and the key of its link row."""
    v, _, loaded = _load(spark, data_dir, "link_lookup")
    resolved = vault_joins.hub_lookup(v.group_log, v.h_users, v.h_groups)
    return vault_joins.link_lookup(resolved, loaded.link())


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link row joined to each of its satellite events."""
    _, _, loaded = _load(spark, data_dir, "link_history")
    return vault_joins.link_history(loaded.link(), loaded.satellite())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of staging, unresolved rows, satellite, distinct pairs and link after a load."""
    v, _, loaded = _load(spark, data_dir, "load_reconciliation")
    staged = v.group_log.agg(F.count(F.lit(1)).alias("n_staged"))
    unresolved = loaded.unresolved.agg(F.count(F.lit(1)).alias("n_unresolved"))
    sat = loaded.satellite().agg(F.count(F.lit(1)).alias("n_satellite"))
    pairs = vault_load.resolved_pairs(v.group_log, v.h_users, v.h_groups).agg(F.count(F.lit(1)).alias("n_pairs"))
    link = loaded.link().agg(F.count(F.lit(1)).alias("n_link"))
    return aggregates.side_by_side([staged, unresolved, sat, pairs, link])


def vault_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared constraint on a freshly loaded vault (all seven checks)."""
    v = Vault.from_dir(spark, data_dir)
    wh = Warehouse.fresh(spark, "vault_integrity_report")
    stamp = vault_load.load_stamp(VAULT_LOAD_DT)
    # Rows as the load builds them; the report counts instead of refusing to write.
    link = vault_load.link_rows(v.group_log, v.h_users, v.h_groups, stamp)
    sat = vault_load.satellite_rows(v.group_log, v.h_users, v.h_groups, stamp)
    wh.recreate("l_user_group_activity", vault_load.LINK_SCHEMA, ("load_date",))
    wh.insert("l_user_group_activity", vault_load.with_load_date(link))
    wh.recreate("s_auth_history", vault_load.SATELLITE_SCHEMA, ("load_date",))
    wh.insert("s_auth_history", vault_load.with_load_date(sat))
    link, sat = wh.table("l_user_group_activity"), wh.table("s_auth_history")
    key = vault_load.LINK_KEY
    pk = quality.check_primary_key(link, key).agg(F.coalesce(F.sum("n_rows"), F.lit(0)))
    checks = [
        ("link_pk", pk),
        ("link_user_not_null", quality.check_not_null(link, ["hk_user_id"])),
        ("link_group_not_null", quality.check_not_null(link, ["hk_group_id"])),
        ("link_user_fk", quality.check_foreign_key(link, v.h_users, "hk_user_id")),
        ("link_group_fk", quality.check_foreign_key(link, v.h_groups, "hk_group_id")),
        ("satellite_link_fk", quality.check_foreign_key(sat, link, key)),
        ("satellite_event_width", quality.check_max_length(sat, {"event": vault_load.EVENT_WIDTH})),
    ]
    parts = []
    for name, df in checks:
        count = df if name == "link_pk" else df.agg(F.count(F.lit(1)))
        parts.append(count.select(F.lit(name).alias("check_name"), F.col(count.columns[0]).cast("long").alias("n_violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hash_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link keys carried by more than one hub-key pair (expected: none)."""
    v = Vault.from_dir(spark, data_dir)
    link = vault_load.link_rows(v.group_log, v.h_users, v.h_groups, vault_load.load_stamp(VAULT_LOAD_DT))
    return quality.key_collisions(link, vault_load.LINK_KEY, ["hk_user_id", "hk_group_id"])


def register_vault_views(vault: Vault, link: DataFrame, satellite: DataFrame) -> None:
    """Make every vault table addressable by its own name in SQL."""
    views = {
        "group_log": vault.group_log,
        "h_users": vault.h_users,
        "h_groups": vault.h_groups,
        "h_dialogs": vault.h_dialogs,
        "l_groups_dialogs": vault.l_groups_dialogs,
        "l_user_message": vault.l_user_message,
        "l_user_group_activity": link,
        "s_auth_history": satellite,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def vault_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion report written as SQL against the loaded vault's tables."""
    v, _, loaded = _load(spark, data_dir, "vault_sql")
    register_vault_views(v, loaded.link(), loaded.satellite())
    return spark.sql(VAULT_CONVERSION_STATEMENT)
