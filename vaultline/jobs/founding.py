"""Jobs on the beginnings of groups and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans import founding
from vaultline.sources.tables import read_table

HUB_REGISTRATION_GAPS_SQL = """
WITH events AS (
    SELECT group_id, event, datetime FROM group_log UNION ALL SELECT group_id, event, datetime FROM group_log_archive),
founded AS (SELECT group_id, min(datetime) AS first_create FROM events WHERE event = 'create' GROUP BY group_id)
SELECT h.hk_group_id, h.group_id, h.registration_dt, f.first_create,
       (epoch_us(f.first_create) - epoch_us(h.registration_dt)) // 1000000 AS gap_seconds
FROM h_groups h JOIN founded f ON h.group_id = f.group_id
WHERE h.registration_dt IS DISTINCT FROM f.first_create AND f.first_create IS NOT NULL"""

WRITER_COHORTS_SQL = """
WITH active AS (
    SELECT DISTINCT m.hk_user_id, date_trunc('month', d.message_ts)::DATE AS month
    FROM l_user_message m JOIN h_dialogs d ON m.hk_message_id = d.hk_message_id
    WHERE m.hk_user_id IS NOT NULL AND d.message_ts IS NOT NULL),
first_month AS (SELECT hk_user_id, min(month) AS cohort_month FROM active GROUP BY hk_user_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM first_month GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n_writers, count(*) / any_value(n) AS share
FROM active JOIN first_month USING (hk_user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2"""


def hub_registration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups that the log, with its archive, and the hub date differently, and by how much."""
    columns = "group_id", "event", "datetime"
    log = read_table(spark, data_dir, "group_log").select(*columns).union(read_table(spark, data_dir, "group_log_archive").select(*columns))
    return founding.registration_gaps(log, read_table(spark, data_dir, "h_groups"))


def writer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writers by the month of their first message, and the share that writes in each later month."""
    return founding.writer_cohorts(read_table(spark, data_dir, "l_user_message"), read_table(spark, data_dir, "h_dialogs"))
