"""Streaming jobs: final results equal the batch answers, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import reports, streams, vault
from vaultline.sources.tables import Vault, read_table
from vaultline.streaming import queries
from vaultline.streaming.sources import log_stream, object_line_stream


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (streams.stream_dedup_events, streams.STREAM_DEDUP_EVENTS_SQL, False),
        (streams.stream_daily_joins, streams.STREAM_DAILY_JOINS_SQL, False),
        (streams.stream_group_conversion, reports.GROUP_CONVERSION_SQL, True),
    ],
    ids=lambda x: getattr(x, "__name__", "x"),
)
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stream_job_equals_batch(spark, request, scale, job, sql, ordered):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_stream_vault_load_pairs_and_keys(spark, sf0001):
    got = streams.stream_vault_load(spark, sf0001).drop("load_dt")
    sql = vault.LOAD_LINK_SQL.replace(f"TIMESTAMP '{vault.VAULT_LOAD_DT}' AS load_dt, ", "")
    assert_same_rows(got, sf0001, sql)


def _chunks(data_dir: str, folder: str, n: int) -> list[str]:
    """Split the staged log, in stored order, into ``n`` files named in arrival order."""
    table = pq.read_table(f"{data_dir}/group_log.parquet")
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_batches(part.to_batches(), schema=table.schema), path)
        paths.append(path)
    return paths


def _land(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def test_log_stored_as_folder_streams_like_one_file(spark, sf0001, scratch):
    folder = os.path.join(scratch, "group_log.parquet")
    os.makedirs(folder)
    _chunks(sf0001, folder, 3)
    for name in ("h_users", "h_groups"):
        os.symlink(f"{sf0001}/{name}.parquet", os.path.join(scratch, f"{name}.parquet"))
    assert_same_rows(streams.stream_dedup_events(spark, scratch), sf0001, streams.STREAM_DEDUP_EVENTS_SQL)
    sql = vault.LOAD_LINK_SQL.replace(f"TIMESTAMP '{vault.VAULT_LOAD_DT}' AS load_dt, ", "")
    assert_same_rows(streams.stream_vault_load(spark, scratch).drop("load_dt"), sf0001, sql)


@pytest.mark.parametrize("kind", ["dedup", "daily", "vault", "conversion"])
def test_many_batches_with_restart(spark, sf0001, scratch, kind):
    staged = os.path.join(scratch, "chunks")
    os.makedirs(staged)
    paths = _chunks(sf0001, staged, 6)
    landing = os.path.join(scratch, "landing")
    ck = os.path.join(scratch, "checkpoint")
    v = Vault.from_dir(spark, sf0001)
    vault_root = os.path.join(scratch, "vault")

    def start():
        stream = log_stream(spark, landing, "*.parquet", max_files=1)
        if kind == "dedup":
            return queries.dedup_events(stream, scratch, ck)
        if kind == "daily":
            return queries.daily_joins(stream, scratch, ck)
        if kind == "vault":
            return queries.vault_load(stream, v.h_users, v.h_groups, vault_root)
        return queries.group_conversion(stream, v, scratch, ck)

    def run():
        started = start()
        queries.run_all_to_end(started if isinstance(started, list) else [started])

    # Later chunks land first, so that most rows arrive out of order.
    _land(paths[4:], landing)
    run()
    _land(paths[:4], landing)
    run()
    run()

    if kind == "dedup":
        assert_same_rows(queries.deduplicated_events(spark, scratch), sf0001, streams.STREAM_DEDUP_EVENTS_SQL)
    elif kind == "daily":
        assert_same_rows(queries.daily_join_counts(spark, scratch), sf0001, streams.STREAM_DAILY_JOINS_SQL)
    elif kind == "vault":
        sql = vault.LOAD_LINK_SQL.replace(f"TIMESTAMP '{vault.VAULT_LOAD_DT}' AS load_dt, ", "")
        assert_same_rows(queries.vault_table(spark, vault_root, "link").drop("load_dt"), sf0001, sql)
        sat = queries.vault_table(spark, vault_root, "satellite")
        unresolved = queries.vault_table(spark, vault_root, "unresolved")
        assert sat.count() + unresolved.count() == read_table(spark, sf0001, "group_log").count()
        assert sat.join(queries.vault_table(spark, vault_root, "link"), "hk_l_user_group_activity", "left_anti").isEmpty()
    else:
        assert_same_rows(queries.latest_report(spark, scratch), sf0001, reports.GROUP_CONVERSION_SQL, ordered=True)


def test_small_objects_share_a_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(6):
        with open(os.path.join(landing, f"{i}.csv"), "w") as file:
            file.write(f"group_id,user_id,user_id_from,event,datetime\n{i},1,,add,2022-07-01 10:00:00\n{i},x,,add,2022-07-01 10:00:00\n")
    query = queries.stage_objects(object_line_stream(spark, landing), landing, scratch, os.path.join(scratch, "checkpoint"))
    queries.run_to_end(query)
    assert sorted(r["group_id"] for r in queries.staged_rows(spark, scratch).collect()) == list(range(6))
    staged = queries.BatchDataset(spark, scratch, "staging", queries.STAGED_SCHEMA)
    assert staged.rows().select("batch_id").distinct().count() == 1
