"""Membership replay and engagement against SQL and against a direct replay in Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import membership as jobs
from vaultline.operators import membership as ms

CASES = [
    (jobs.membership_as_of, jobs.MEMBERSHIP_AS_OF_SQL),
    (jobs.membership_spans, jobs.MEMBERSHIP_SPANS_SQL),
    (jobs.rejoin_counts, jobs.REJOIN_COUNTS_SQL),
    (jobs.invitation_stats, jobs.INVITATION_STATS_SQL),
    (jobs.daily_group_activity, jobs.DAILY_GROUP_ACTIVITY_SQL),
    (jobs.churn_after_join, jobs.CHURN_AFTER_JOIN_SQL),
    (jobs.event_order_anomalies, jobs.EVENT_ORDER_ANOMALIES_SQL),
    (jobs.duplicate_events, jobs.DUPLICATE_EVENTS_SQL),
    (jobs.time_to_first_message, jobs.TIME_TO_FIRST_MESSAGE_SQL),
    (jobs.strict_first_message_conversion, jobs.STRICT_FIRST_MESSAGE_CONVERSION_SQL),
    (jobs.author_without_join, jobs.AUTHOR_WITHOUT_JOIN_SQL),
    (jobs.invited_vs_self_conversion, jobs.INVITED_VS_SELF_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_strict_conversion_order(spark, sf001):
    assert_same_rows(
        jobs.strict_first_message_conversion(spark, sf001), sf001, jobs.STRICT_FIRST_MESSAGE_CONVERSION_SQL, ordered=True
    )


def _replay(events):
    """Direct state-machine replay of one pair's (datetime, kind) events."""
    spans, open_at = [], None
    for t, kind in sorted(set(events), key=lambda e: (e[0], e[1] != "leave")):
        if kind in ("add", "create") and open_at is None:
            open_at = t
        elif kind == "leave" and open_at is not None:
            spans.append((open_at, t))
            open_at = None
    if open_at is not None:
        spans.append((open_at, None))
    return spans


def test_spans_match_direct_replay(spark):
    def t(h):
        return dt.datetime(2021, 1, 1) + dt.timedelta(hours=h)

    rows = [
        (1, 1, None, "leave", t(0)),   # leave while closed: ignored
        (1, 1, None, "add", t(1)),
        (1, 1, None, "add", t(2)),     # join while open: ignored
        (1, 1, None, "add", t(2)),     # exact repeat
        (1, 1, None, "leave", t(3)),
        (1, 1, None, "leave", t(4)),
        (1, 1, 7, "add", t(5)),
        (1, 1, None, "leave", t(5)),   # tie: the leave comes first, the add reopens
        (2, 1, None, "create", t(0)),
        (2, 1, None, "remove", t(1)),  # other events change nothing
        (2, 2, None, "ADD", t(0)),     # not an exact 'add'
    ]
    log = spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz")
    got = sorted((r.group_id, r.user_id, r.joined_at, r.left_at) for r in ms.membership_spans(log).collect())
    expected = []
    pairs = {}
    for g, u, _, e, ts in rows:
        if e in ("add", "create", "leave"):
            pairs.setdefault((g, u), []).append((ts, e))
    for (g, u), ev in pairs.items():
        expected += [(g, u, a, b) for a, b in _replay(ev)]
    assert got == sorted(expected)


def test_late_rows_follow_storage_order(spark, sf0001):
    path = f"{sf0001}/group_log.parquet"
    table = pq.read_table(path).to_pylist()
    expected, latest = [], None
    for i, r in enumerate(table, start=1):
        if latest is not None and (latest - r["datetime"]).total_seconds() > 3600:
            expected.append((i, int((latest - r["datetime"]).total_seconds())))
        latest = r["datetime"] if latest is None else max(latest, r["datetime"])
    got = sorted((r.row_number, r.lag_seconds) for r in jobs.late_rows(spark, sf0001).collect())
    assert got == expected and expected


def test_late_rows_chunks_agree(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/group_log.parquet")
    whole = sorted(ms.late_rows(log).collect())
    chunked = sorted(ms.late_rows(log, chunk_rows=97).collect())
    assert whole == chunked


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.group_retention, jobs.GROUP_RETENTION_SQL), (jobs.inviter_conversion, jobs.INVITER_CONVERSION_SQL)],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_added_jobs_match_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_spans_of_a_pair_cut_across_many_partitions(spark):
    # Made-up log for the test: one pair with thousands of events next to small pairs.
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(3000):
        kind = "add" if (i // 3) % 2 == 0 else "leave"
        rows.append((4, 1, None, kind, base + dt.timedelta(minutes=i)))
    for g in range(5, 40):
        rows.append((g, 2, None, "add", base))
        rows.append((g, 2, None, "leave", base + dt.timedelta(days=g)))
    log = spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz")
    expected = []
    pairs = {}
    for g, u, _, e, ts in rows:
        pairs.setdefault((g, u), []).append((ts, e))
    for (g, u), ev in pairs.items():
        expected += [(g, u, a, b) for a, b in _replay(ev)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = sorted((r.group_id, r.user_id, r.joined_at, r.left_at) for r in ms.membership_spans(log).collect())
            assert got == sorted(expected), n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
