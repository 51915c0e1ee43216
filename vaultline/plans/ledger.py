"""A commit ledger that makes repeated or resumed loads exactly-once.

Every load writes its rows into a folder of its own attempt and, only after
all of its writes succeeded, appends one small commit record.  Readers keep
rows of committed attempts only (the latest attempt per load), so a load that
stopped half-way is invisible and a rerun neither duplicates nor loses rows —
and nothing has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER_SCHEMA = "load_id STRING, attempt STRING, committed_at TIMESTAMP_NTZ, detail STRING"


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def records(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        except Exception as err:  # an empty ledger has no folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def committed(self) -> DataFrame:
        """The winning (latest) committed attempt of every load."""
        latest = Window.partitionBy("load_id").orderBy(F.desc("committed_at"), F.desc("attempt"))
        return self.records().withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")

    def is_committed(self, load_id: str) -> bool:
        return not self.records().where(F.col("load_id") == load_id).isEmpty()

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:16]

    def commit(self, load_id: str, attempt: str, detail: str = "") -> None:
        now = dt.datetime.now().replace(microsecond=0)
        row = self.spark.createDataFrame([(load_id, attempt, now, detail)], LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def visible(self, rows: DataFrame) -> DataFrame:
        """Rows of committed attempts only; ``rows`` carries an ``attempt`` column."""
        return rows.join(self.committed().select("attempt"), "attempt", "left_semi")


@dataclass
class CommittedTables:
    """Tables below one folder that grow by committed loads only."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.ledger = Ledger(self.spark, f"{self.root}/_ledger")

    def _dataset(self, name: str, schema: str) -> DataFrame:
        """The committed rows of a table; ``schema`` ends with the column attempt."""
        path = f"{self.root}/{name}"
        try:
            rows = self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            rows = self.spark.createDataFrame([], schema)
        return self.ledger.visible(rows)

    def _append(self, name: str, rows: DataFrame, attempt: str) -> None:
        out = rows.withColumn("attempt", F.lit(attempt))
        out.write.mode("append").partitionBy("attempt").parquet(f"{self.root}/{name}")
