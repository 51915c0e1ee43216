"""The whole chain in one job: bucket objects -> staging -> link -> satellite -> report.

Every step is a Spark job; staging, link and satellite are stored tables, and
the report is read from the stored link and satellite, which share their
bucketing on the link key so their join needs no shuffle.  Running the chain
again on the same objects rebuilds the same tables and the same report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.ranking import oldest_groups
from vaultline.plans import ingest, reports, vault_load
from vaultline.plans.storage import Warehouse
from vaultline.sources.tables import Vault


@dataclass
class RefreshResult:
    report: DataFrame
    stage: ingest.StageResult
    vault: vault_load.VaultLoad


def conversion_from_vault(link: DataFrame, satellite: DataFrame, vault: Vault, n: int = 10) -> DataFrame:
    """The conversion report with joiners read from the loaded link and satellite."""
    cohort = oldest_groups(vault.h_groups, n)
    cohort_keys = F.broadcast(cohort.select("hk_group_id"))
    adds = satellite.where(F.col("event") == "add").select(vault_load.LINK_KEY).distinct()
    joined = link.join(adds, vault_load.LINK_KEY).join(cohort_keys, "hk_group_id", "left_semi")
    joiners = joined.groupBy("hk_group_id").agg(F.count_distinct("hk_user_id").alias("cnt_added_users"))
    authors = reports.author_counts(vault, cohort)
    metrics = joiners.join(authors, "hk_group_id", "left").select(
        "hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages"
    )
    return reports.conversion(metrics)


def vault_refresh(
    wh: Warehouse,
    vault: Vault,
    base_uri: str,
    keys: list[str],
    load_dt: dt.datetime | str | None = None,
    buckets: int | None = None,
) -> RefreshResult:
    """Stage the objects, rebuild link and satellite from staging alone, return the report."""
    stage = ingest.stage_objects(wh, base_uri, keys)
    staged = wh.table("group_log").select(*ingest.LOG_FIELDS)
    loaded = vault_load.load_vault(wh, staged, vault.h_users, vault.h_groups, load_dt, buckets)
    report = conversion_from_vault(loaded.link(), wh.table(loaded.satellite_table), vault)
    return RefreshResult(report, stage, loaded)
