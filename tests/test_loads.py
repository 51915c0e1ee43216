"""Hub loads, incremental loads and their restart safety."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import loads, quality
from vaultline.plans.hubs import HubTable
from vaultline.plans import staging
from vaultline.plans.incremental import IncrementalVault
from vaultline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (loads.load_hub, loads.LOAD_HUB_SQL),
        (loads.load_user_hub, loads.LOAD_USER_HUB_SQL),
        (loads.incremental_vault_load, loads.INCREMENTAL_VAULT_LOAD_SQL),
        (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_load_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_hub_rerun_adds_nothing(spark, sf0001, scratch):
    hub = HubTable(read_table(spark, sf0001, "h_groups"), scratch, "group_id", "hk_group_id")
    staged = staging.accepted(quality.typed_lines(spark, sf0001))
    first = hub.append_new(staged, None, loads.HUB_LOAD_DT)
    assert first.count() > 0
    assert hub.append_new(staged, None, loads.HUB_LOAD_DT).count() == 0
    assert hub.rows().count() == read_table(spark, sf0001, "h_groups").count() + first.count()


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["unresolved", "link", "satellite"])
def test_restart_gives_uninterrupted_result(spark, sf0001, scratch, stop_at):
    clean = IncrementalVault(spark, f"{scratch}/clean")
    loads.run_incremental(clean, spark, sf0001)

    stopped = IncrementalVault(spark, f"{scratch}/stopped")
    calls = {"n": 0}

    def stop_in_second_load(step):
        if step == stop_at:
            calls["n"] += 1
            if calls["n"] == 2:
                raise Stop(step)

    with pytest.raises(Stop):
        loads.run_incremental(stopped, spark, sf0001, stop_after=stop_in_second_load)
    loads.run_incremental(stopped, spark, sf0001)
    loads.run_incremental(stopped, spark, sf0001)

    def rows(df):
        return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))

    assert rows(stopped.link()) == rows(clean.link())
    assert rows(stopped.satellite()) == rows(clean.satellite())
    assert stopped.satellite().count() == clean.satellite().count()
