"""Storage layouts of the staged log and report exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.quality import staged_file_lines
from vaultline.plans import reports, storage
from vaultline.plans.storage import Warehouse
from vaultline.session import new_workspace
from vaultline.sources.tables import Vault, read_table

# Age reference of the compaction: the last day of the staged log.
COMPACT_AS_OF = dt.date(2022, 7, 12)
CLUSTER_BUCKETS = 8

STAGING_SQL = "SELECT group_id, user_id, user_id_from, event, datetime FROM group_log"

APPEND_SELECT_SQL = """
SELECT event, datetime, user_id, group_id, user_id_from FROM group_log
UNION ALL
SELECT event, datetime, user_id, group_id, user_id_from FROM group_log"""

WRITE_DATE_PARTITIONED_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, CAST(datetime AS DATE) AS event_date FROM group_log"""

COMPACT_CALENDAR_SQL = f"""
WITH d AS (SELECT CAST(datetime AS DATE) AS d FROM group_log)
SELECT CASE WHEN year(DATE '{COMPACT_AS_OF}') - year(d) >= 2 THEN date_trunc('year', d)
            WHEN (year(DATE '{COMPACT_AS_OF}') * 12 + month(DATE '{COMPACT_AS_OF}'))
                 - (year(d) * 12 + month(d)) >= 3 THEN date_trunc('month', d)
            ELSE d END::DATE AS period,
       count(*) AS n_rows, min(d) AS first_date, max(d) AS last_date
FROM d GROUP BY 1"""


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accepted file lines, then replace staging whole with the staged log."""
    wh = Warehouse.fresh(spark, "staging_refresh")
    storage.staging_refresh(wh, staged_file_lines(spark, data_dir))
    return storage.staging_refresh(wh, read_table(spark, data_dir, "group_log"))


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged log twice to a table whose columns come in another order."""
    wh = Warehouse.fresh(spark, "append_select")
    wh.recreate("target", "event STRING, datetime TIMESTAMP_NTZ, user_id BIGINT, group_id BIGINT, user_id_from BIGINT")
    log = read_table(spark, data_dir, "group_log").select("group_id", "user_id", "user_id_from", "event", "datetime")
    storage.append_select(wh, log, "target")
    storage.append_select(wh, log, "target")
    return wh.table("target")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log bucketed on (group_id, user_id) and sorted inside each bucket."""
    wh = Warehouse.fresh(spark, "write_clustered")
    log = read_table(spark, data_dir, "group_log").select(*storage.STAGING_COLUMNS)
    keys = ("group_id", "user_id")
    return storage.write_clustered(wh, log, "group_log_clustered", keys, keys, CLUSTER_BUCKETS)


def write_group_day_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log for filters on group or day; returns what each file holds."""
    wh = Warehouse.fresh(spark, "write_group_day_layout")
    return storage.file_ranges(storage.write_group_day_layout(wh, read_table(spark, data_dir, "group_log"), "group_log"))


def write_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log partitioned by event day."""
    path = new_workspace(spark, "write_date_partitioned") + "/group_log"
    log = read_table(spark, data_dir, "group_log")
    return storage.write_date_partitioned(log, path).select(*storage.STAGING_COLUMNS, "event_date")


def compact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staged log into day, month and year partitions by age; summarise each period."""
    path = new_workspace(spark, "compact_calendar") + "/group_log"
    copy = storage.compact_calendar(read_table(spark, data_dir, "group_log"), path, COMPACT_AS_OF)
    day = F.to_date("datetime")
    return copy.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversion report as one headered CSV folder and read it back."""
    path = new_workspace(spark, "report_export") + "/group_conversion"
    report = reports.group_conversion(Vault.from_dir(spark, data_dir))
    return storage.export_csv(report, path)
