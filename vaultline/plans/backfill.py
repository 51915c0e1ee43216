"""Merging recovered history into a log that is stored by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.calendar import timestamp_to_date
from vaultline.plans.ledger import Ledger
from vaultline.plans.staging import LOG_FIELDS
from vaultline.plans.storage import spread_by_range

STORED_SCHEMA = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ, attempt STRING, event_date DATE"


class DailyLog:
    """A log in folders of event days, which grows by committed additions.

    An addition writes new files next to those of its days and touches no others.
    Until it is committed in the ledger nobody sees it, so one that stopped
    half-way can simply be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/log"
        self.ledger = Ledger(spark, f"{root.rstrip('/')}/_ledger")

    def stored(self) -> DataFrame:
        """The committed rows with their event_date and the attempt that added them."""
        return self.ledger.visible(self.spark.read.schema(STORED_SCHEMA).parquet(self.path))

    def rows(self) -> DataFrame:
        return self.stored().select(*LOG_FIELDS)

    def write(self, rows: DataFrame) -> str:
        """Write rows that nobody sees yet; returns the attempt to commit."""
        attempt = self.ledger.new_attempt()
        dated = rows.select(*LOG_FIELDS, F.lit(attempt).alias("attempt"), timestamp_to_date("datetime").alias("event_date"))
        spread_by_range(dated, ["event_date"], ["datetime"]).write.mode("append").partitionBy("attempt", "event_date").parquet(self.path)
        return attempt

    def add(self, rows: DataFrame) -> str:
        attempt = self.write(rows)
        self.ledger.commit(attempt, attempt)
        return attempt

    def backfill(self, history: DataFrame) -> DataFrame:
        """Add the rows of ``history`` that the log lacks, equal ones once.

        Returns event_date, n_before, n_added and n_after of every day that
        gained rows.  Rows are compared in all fields, NULL equal to NULL, and
        only with those of the days that ``history`` has.
        """
        offered = history.select(*LOG_FIELDS).distinct().withColumn("event_date", timestamp_to_date("datetime")).alias("new")
        stored = self.stored()
        held = stored.join(offered.select("event_date").distinct(), "event_date", "left_semi")
        held = held.unionByName(stored.where("event_date IS NULL")).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in LOG_FIELDS]
        attempt = self.add(offered.join(held, same, "left_anti"))
        added = F.col("attempt") == attempt
        days = self.stored().groupBy("event_date").agg(F.count_if(~added).alias("n_before"), F.count_if(added).alias("n_added"))
        return days.where("n_added > 0").withColumn("n_after", F.col("n_before") + F.col("n_added"))
