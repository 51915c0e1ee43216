"""From CSV objects in a bucket to the typed staging table.

One distributed read covers every listed object; lines are bound to their
object's header by name, typed, and split into accepted staging rows and
rejected lines (object key, line number and the first failing field).  The
whole batch is validated before staging is replaced, and staging is replaced
in one overwrite that leaves no stale day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans import staging, storage
from vaultline.plans.storage import Warehouse
from vaultline.sources.csv_objects import ingest_objects

LOG_FIELDS = staging.LOG_FIELDS
REJECTS_SCHEMA = "object_key STRING, line_no BIGINT, reason STRING"


def raw_lines(spark: SparkSession, base_uri: str, keys: list[str]) -> DataFrame:
    """``object_key``, ``line_no`` and the five log fields as text, for every listed object."""
    return ingest_objects(spark, base_uri, keys, LOG_FIELDS).withColumnRenamed("record_no", "line_no")


def scan_objects(spark: SparkSession, base_uri: str, keys: list[str]) -> DataFrame:
    """Every line typed: object_key, line_no, five typed fields and ``bad_field``."""
    typed = staging.type_lines(raw_lines(spark, base_uri, keys))
    return typed.select("object_key", "line_no", *LOG_FIELDS, "bad_field")


@dataclass
class StageResult:
    staged: DataFrame
    rejects: DataFrame
    loaded_rows: int


def stage_objects(wh: Warehouse, base_uri: str, keys: list[str], table: str = "group_log") -> StageResult:
    """Replace staging with the accepted lines of the listed objects; keep rejects aside.

    The typed lines are checkpointed once, so the header check, the rejects
    write and the staging overwrite all read the same rows.
    """
    typed = scan_objects(wh.spark, base_uri, keys).checkpoint(eager=True)
    accepted = staging.accepted(typed)
    storage.validate_batch(accepted)
    rejects_table = f"{table}_rejects"
    wh.recreate(rejects_table, REJECTS_SCHEMA)
    wh.insert(rejects_table, staging.rejected(typed))
    staged = storage.staging_refresh(wh, accepted, table)
    loaded = staged.count()
    return StageResult(staged, wh.table(rejects_table), loaded)
