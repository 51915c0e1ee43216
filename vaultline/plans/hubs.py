"""Hubs that grow by appending rows for business keys seen for the first time.

A hub is its existing rows (read-only here) plus the rows loads appended.
New hash keys depend only on the business key; before rows are appended the
load checks that no new key collides with an existing or another new key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators import quality
from vaultline.plans import vault_load
from vaultline.session import ensure_checkpoint_dir

HUB_COLUMNS = ("registration_dt", "load_dt", "load_src")


class HubTable:
    def __init__(self, base: DataFrame, root: str, business_key: str, hash_col: str):
        self.spark = base.sparkSession
        self.base = base.select(hash_col, business_key, *HUB_COLUMNS)
        self.root = root.rstrip("/")
        self.business_key = business_key
        self.hash_col = hash_col

    def additions(self) -> DataFrame:
        schema = f"{self.hash_col} BIGINT, {self.business_key} BIGINT, registration_dt TIMESTAMP_NTZ, load_dt TIMESTAMP_NTZ, load_src STRING"
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/additions")
            return rows.select(self.hash_col, self.business_key, *HUB_COLUMNS)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        return self.base.unionByName(self.additions())

    def append_new(self, staged: DataFrame, registration: Column | None, load_dt: str) -> DataFrame:
        """Append rows for the staged business keys the hub lacks; return the appended rows.

        A second call with the same staged rows appends nothing.
        """
        ensure_checkpoint_dir(self.spark)
        current = self.rows()
        fresh = vault_load.new_hub_rows(
            staged, current, self.business_key, self.hash_col, registration, vault_load.load_stamp(load_dt)
        ).checkpoint(eager=True)
        clash = fresh.select(self.hash_col).join(current.select(self.hash_col), self.hash_col, "left_semi")
        quality.require_none(clash, f"new {self.hash_col} equal to an existing key")
        quality.require_none(quality.check_primary_key(fresh, self.hash_col), f"new {self.hash_col} unique")
        batch = f"{self.root}/additions/batch={uuid.uuid4().hex[:12]}"
        fresh.write.parquet(batch)
        return self.spark.read.parquet(batch).select(self.hash_col, self.business_key, *HUB_COLUMNS)
