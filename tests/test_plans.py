"""Physical plans: pushdown, pruning, bounded broadcasts and shuffle-free bucketed joins."""

from __future__ import annotations

from vaultline.jobs import reports
from vaultline.operators.vault_joins import LINK_KEY
from vaultline.plans import vault_load
from vaultline.plans.storage import Warehouse
from vaultline.sources.tables import Vault


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf0001):
    df = reports.group_conversion(spark, sf0001)
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(event,add)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<group_id:bigint,user_id:bigint,event:string>" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = reports.user_group_messages(spark, sf0001)
    plan = plan_text(df)
    assert "ReadSchema: struct<hk_message_id:bigint,hk_group_id:bigint>" in plan
    assert "ReadSchema: struct<hk_user_id:bigint,hk_message_id:bigint>" in plan


def test_bucketed_link_satellite_join_has_no_shuffle(spark, sf0001):
    v = Vault.from_dir(spark, sf0001)
    wh = Warehouse.fresh(spark, "plan_test")
    loaded = vault_load.load_vault(wh, v.group_log, v.h_users, v.h_groups, "2022-07-13 00:00:00", buckets=4)
    link = wh.table(loaded.link_table)
    sat = wh.table(loaded.satellite_table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = link.join(sat, LINK_KEY)
        plan = plan_text(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan, plan
    assert joined.count() == v.group_log.count() - loaded.unresolved.count()


def test_cohort_broadcast_is_the_only_forced_one(spark, sf0001):
    df = reports.group_conversion_all_groups(spark, sf0001)
    logical = df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()
    cohort = reports.group_conversion(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in cohort.lower()
