"""Backfills, replays of unresolved rows, emptied tables and the reach plan."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from vaultline.functions.audit import audit_columns
from vaultline.jobs import history, loads, membership, quality
from vaultline.plans.backfill import DailyLog
from vaultline.plans.hubs import HubTable
from vaultline.plans.incremental import IncrementalVault
from vaultline.plans.reach import current_members, reach_plan
from vaultline.plans.storage import Warehouse
from vaultline.sources.tables import read_table

LOG = "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz"


@pytest.mark.parametrize("job,sql", [
    (history.log_backfill, history.LOG_BACKFILL_SQL),
    (history.unresolved_replay, history.UNRESOLVED_REPLAY_SQL),
], ids=["backfill", "replay"])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_backfill_again_or_after_a_stop(spark, sf0001, scratch):
    log = DailyLog(spark, scratch)
    log.add(read_table(spark, sf0001, "group_log"))
    before = log.rows().count()
    archive = read_table(spark, sf0001, "group_log_archive")
    log.write(archive)  # stopped before its commit
    assert log.rows().count() == before
    added = sum(r.n_added for r in log.backfill(archive).collect())
    assert added > 0 and log.rows().count() == before + added
    assert log.backfill(archive).isEmpty()


def test_replay_empties_the_report(spark, sf0001, scratch):
    h_users, h_groups = read_table(spark, sf0001, "h_users"), read_table(spark, sf0001, "h_groups")
    vault = IncrementalVault(spark, f"{scratch}/vault")
    vault.load("lines", quality.typed_lines(spark, sf0001), h_users, h_groups, loads.FIRST_LOAD_DT)
    waiting, loaded = vault.unresolved().count(), vault.satellite().count()
    assert waiting and vault.rejected().count() == quality.typed_lines(spark, sf0001).where("bad_field IS NOT NULL").count() > 0
    vault.replay(h_users, h_groups, loads.SECOND_LOAD_DT)
    assert (vault.unresolved().count(), vault.satellite().count()) == (waiting, loaded)
    users = HubTable(h_users, f"{scratch}/users", "user_id", "hk_user_id")
    groups = HubTable(h_groups, f"{scratch}/groups", "group_id", "hk_group_id")
    users.append_new(vault.unresolved(), None, loads.HUB_LOAD_DT)
    groups.append_new(vault.unresolved(), None, loads.HUB_LOAD_DT)
    assert vault.replay(users.rows(), groups.rows(), loads.SECOND_LOAD_DT)
    assert vault.unresolved().isEmpty() and vault.satellite().count() == loaded + waiting
    assert not vault.replay(users.rows(), groups.rows(), loads.SECOND_LOAD_DT)


def test_recreated_tables(spark, sf0001):
    rows = history.recreate_table(spark, sf0001).collect()
    assert [r.position for r in rows] == [*range(1, 6), *range(1, 6), *range(1, 7)]
    types = {r.column_name: r.data_type for r in rows}
    assert (types["event"], types["load_src"], types["event_dt"], types["hk_user_id"]) == ("varchar(10)", "varchar(20)", "timestamp_ntz", "bigint")
    assert all(r.n_dropped > 0 and r.n_rows == 0 for r in rows)
    wh = Warehouse.fresh(spark, "recreate_test")
    assert wh.clear("notes", "note VARCHAR(10)") == 0
    with pytest.raises(Exception, match="(?i)length"):
        wh.insert("notes", spark.createDataFrame([("eleven char",)], "note string"))


def test_tables_of_an_earlier_session_are_recreated(spark):
    first = Warehouse.fresh(spark, "earlier_session")
    first.save("notes", spark.range(4))
    later = Warehouse(spark, first.root, first.database)
    assert later.clear("notes", "note VARCHAR(10)") == 4
    assert (later.table("notes").columns, later.table("notes").count()) == (["note"], 0)
    (kept,) = [t.name for t in spark.catalog.listTables(first.database) if t.name.startswith("notes_before_")]
    assert later.table(kept).count() == 4


def test_staging_shows_old_rows_until_the_switch(spark):
    wh = Warehouse.fresh(spark, "switch_test")
    old, new = spark.range(3), spark.range(5)
    wh.publish("staged", old, "id BIGINT", lambda written: None)
    wh.publish("staged", new, "id BIGINT", lambda written: assert_rows(wh, 3))
    assert_rows(wh, 5)


def assert_rows(wh, n):
    assert wh.table("staged").count() == n


def test_audit_columns(spark):
    stamped = audit_columns(spark.range(50).repartition(4), "bucket").collect()
    assert len({r.load_dt for r in stamped}) == 1 and {r.load_src for r in stamped} == {"bucket"}
    fixed = audit_columns(spark.range(1), load_dt=dt.datetime(2022, 7, 13, 1, 2, 3)).first()
    assert (fixed.load_dt, fixed.load_src) == (dt.datetime(2022, 7, 13, 1, 2, 3), "s3")
    with pytest.raises(ValueError):
        audit_columns(spark.range(1), "x" * 21)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_reach_plan_is_greedy(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    _, events = duckdb_rows(data_dir, "SELECT group_id, user_id, event, datetime FROM group_log WHERE event IN ('add', 'create', 'leave')")
    latest = {}
    for group, user, event, at in events:
        latest[group, user] = max(latest.get((group, user), (at, False)), (at, event == "leave"))
    groups = {}
    for (group, user), (_, left) in latest.items():
        if not left:
            groups.setdefault(group, set()).add(user)
    expected, reached = [], set()
    for step in range(1, 6):
        best = min(groups, key=lambda g: (-len(groups[g] - reached), g))
        n_new = len(groups[best] - reached)
        reached |= groups[best]
        expected.append((step, best, len(groups[best]), n_new, len(reached)))
    assert [tuple(r) for r in membership.ad_reach_plan(spark, data_dir).collect()] == expected


def test_reach_plan_ends_when_nobody_is_left(spark):
    at = dt.datetime(2022, 1, 1)
    rows = [(1, 1, None, "add", at), (1, 2, None, "create", at), (2, 2, None, "add", at), (3, 9, None, "add", at), (3, 9, None, "leave", at)]
    log = spark.createDataFrame(rows, LOG)
    assert [tuple(r) for r in reach_plan(current_members(log)).collect()] == [(1, 1, 2, 2, 2)]
    assert reach_plan(current_members(log.limit(0))).isEmpty()
