"""Exactly-once Parquet datasets written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.ledger import Ledger


class BatchDataset:
    """Rows appended per micro-batch; readers see each committed batch once."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema + ", batch_id BIGINT, attempt STRING"
        self.ledger = Ledger(spark, f"{root.rstrip('/')}/_ledger_{name}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(str(batch_id)):
            return
        attempt = self.ledger.new_attempt()
        out = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
        out.write.mode("append").partitionBy("batch_id", "attempt").parquet(self.path)
        self.ledger.commit(str(batch_id), attempt)

    def rows(self) -> DataFrame:
        try:
            raw = self.spark.read.schema(self.schema).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            raw = self.spark.createDataFrame([], self.schema)
        return self.ledger.visible(raw)

    def latest(self, keys: list[str]) -> DataFrame:
        """For a changelog of updated rows: each key's row from its latest batch."""
        data = self.rows()
        cols = [c for c in data.columns if c not in (*keys, "batch_id", "attempt")]
        last = data.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
        return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])
