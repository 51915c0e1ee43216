"""Incremental vault loads that survive restarts.

A vault here is a link and a satellite stored as Parquet datasets split by
load attempt.  Each load:

1. skips objects that a committed load already holds,
2. sets aside rejected lines, and rows that don't resolve through the hubs,
3. appends link rows only for pairs no committed load holds yet,
4. appends one satellite row per resolved row, repeats kept,
5. and finally commits one ledger record naming the load.

Rows of an attempt that never committed stay invisible, so restarting after
a stop at any point gives the same tables as an uninterrupted run, without
deleting anything.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans import staging, vault_load
from vaultline.plans.ledger import CommittedTables

LINK_DATA_SCHEMA = (
    "hk_l_user_group_activity BIGINT, hk_user_id BIGINT, hk_group_id BIGINT, load_dt TIMESTAMP_NTZ, "
    "load_src STRING, attempt STRING"
)
SATELLITE_DATA_SCHEMA = (
    "hk_l_user_group_activity BIGINT, user_id_from BIGINT, event STRING, event_dt TIMESTAMP_NTZ, "
    "load_dt TIMESTAMP_NTZ, load_src STRING, attempt STRING"
)
UNRESOLVED_SCHEMA = (
    "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ, "
    "missing STRING, attempt STRING"
)
REJECTED_SCHEMA = "object_key STRING, line_no BIGINT, reason STRING, attempt STRING"
SETTLED_SCHEMA = "settled STRING, attempt STRING"
OBJECTS_SCHEMA = "object_key STRING, attempt STRING"


class IncrementalVault(CommittedTables):
    def link(self) -> DataFrame:
        return self._dataset("link", LINK_DATA_SCHEMA).select(*vault_load.LINK_COLUMNS)

    def satellite(self) -> DataFrame:
        return self._dataset("satellite", SATELLITE_DATA_SCHEMA).select(*vault_load.SATELLITE_COLUMNS)

    def unresolved(self) -> DataFrame:
        """Rows that wait for their user or group to get a hub row."""
        return self._waiting().drop("attempt")

    def _waiting(self) -> DataFrame:
        settled = self._dataset("settled", SETTLED_SCHEMA).select(F.col("settled").alias("attempt"))
        return self._dataset("unresolved", UNRESOLVED_SCHEMA).join(settled, "attempt", "left_anti")

    def rejected(self) -> DataFrame:
        """Lines that loads left out: object_key, line_no and the field at fault."""
        return self._dataset("rejected", REJECTED_SCHEMA).drop("attempt")

    def loaded_objects(self) -> DataFrame:
        """The object_key of every object that a committed load holds."""
        return self._dataset("objects", OBJECTS_SCHEMA).select("object_key")

    def load(
        self,
        load_id: str,
        batch: DataFrame,
        h_users: DataFrame,
        h_groups: DataFrame,
        load_dt: str,
        stop_after: Callable[[str], None] | None = None,
        settled: DataFrame | None = None,
    ) -> bool:
        """Load one batch exactly once; return False when the ledger already has it.

        ``batch`` holds staging rows, or typed lines of objects (with
        object_key, line_no and bad_field, see ``staging.type_lines``).  Objects
        that a committed load holds are left out.  ``stop_after`` is
        called after each write step with its name (a hook for stopping the
        job part-way).  ``settled`` lists attempts whose unresolved rows this
        batch holds.
        """
        if self.ledger.is_committed(load_id):
            return False
        attempt = self.ledger.new_attempt()
        stamp = vault_load.load_stamp(load_dt)
        if "object_key" in batch.columns:
            batch = batch.join(self.loaded_objects(), "object_key", "left_anti")
            self._append("objects", batch.select("object_key").distinct(), attempt)
            self._append("rejected", staging.rejected(batch), attempt)
            batch = staging.accepted(batch)
        if settled is not None:
            self._append("settled", settled, attempt)
        staged = batch.select(*staging.LOG_FIELDS)

        unresolved = vault_load.unresolved_rows(staged, h_users, h_groups)
        self._append("unresolved", unresolved, attempt)
        _step(stop_after, "unresolved")

        fresh = vault_load.link_rows(staged, h_users, h_groups, stamp)
        known = self.link().select("hk_user_id", "hk_group_id")
        fresh = fresh.join(known, ["hk_user_id", "hk_group_id"], "left_anti").select(*vault_load.LINK_COLUMNS)
        vault_load.check_link(fresh)
        self._append("link", fresh, attempt)
        _step(stop_after, "link")

        sat = vault_load.satellite_rows(staged, h_users, h_groups, stamp)
        mine = self.spark.read.schema(LINK_DATA_SCHEMA).parquet(f"{self.root}/link").where(F.col("attempt") == attempt)
        vault_load.check_satellite(sat, self.link().unionByName(mine.select(*vault_load.LINK_COLUMNS)))
        self._append("satellite", sat, attempt)
        _step(stop_after, "satellite")

        self.ledger.commit(load_id, attempt, json.dumps({"load_dt": load_dt}))
        return True

    def replay(self, h_users: DataFrame, h_groups: DataFrame, load_dt: str) -> bool:
        """Load the unresolved rows again; return False when there are none.

        Rows that still lack a hub row stay unresolved.
        """
        waiting = self._waiting()
        if waiting.isEmpty():
            return False
        settled = waiting.select(F.col("attempt").alias("settled")).distinct()
        return self.load(f"replay-{self.ledger.new_attempt()}", waiting, h_users, h_groups, load_dt, settled=settled)


def _step(hook: Callable[[str], None] | None, name: str) -> None:
    if hook is not None:
        hook(name)
