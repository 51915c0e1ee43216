"""Streaming jobs run over the whole staged log as one stream, to the end of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.session import new_workspace
from vaultline.sources.tables import Vault, read_table
from vaultline.streaming import queries
from vaultline.streaming.sources import staged_log_stream

STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM group_log"

STREAM_DAILY_JOINS_SQL = """
SELECT group_id, CAST(datetime AS DATE) AS event_date, count(*) AS n_add
FROM group_log WHERE event = 'add' GROUP BY 1, 2"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log as a stream with exact repeats dropped; the output read back."""
    ws = new_workspace(spark, "stream_dedup_events")
    queries.run_to_end(queries.dedup_events(staged_log_stream(spark, data_dir), ws, f"{ws}/checkpoint"))
    return queries.deduplicated_events(spark, ws)


def stream_daily_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running joins per group and day over the staged log as a stream; final counts."""
    ws = new_workspace(spark, "stream_daily_joins")
    queries.run_to_end(queries.daily_joins(staged_log_stream(spark, data_dir), ws, f"{ws}/checkpoint"))
    return queries.daily_join_counts(spark, ws)


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and satellite kept current from the staged log as a stream; the final link."""
    ws = new_workspace(spark, "stream_vault_load")
    h_users, h_groups = read_table(spark, data_dir, "h_users"), read_table(spark, data_dir, "h_groups")
    queries.run_all_to_end(queries.vault_load(staged_log_stream(spark, data_dir), h_users, h_groups, ws))
    return queries.vault_table(spark, ws, "link")


def stream_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-oldest-groups conversion report kept current over the staged log as a stream."""
    ws = new_workspace(spark, "stream_group_conversion")
    vault = Vault.from_dir(spark, data_dir)
    queries.run_to_end(queries.group_conversion(staged_log_stream(spark, data_dir), vault, ws, f"{ws}/checkpoint"))
    return queries.latest_report(spark, ws)
