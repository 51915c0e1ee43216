"""Messages against membership, newcomers and recommendations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from vaultline.jobs import talk as jobs
from vaultline.plans import recommend, talk
from vaultline.sources.tables import Vault, read_table

JOBS = {"messages": (jobs.messages_by_membership, jobs.MESSAGES_BY_MEMBERSHIP_SQL), "newcomers": (jobs.newcomer_funnel, jobs.NEWCOMER_FUNNEL_SQL)}


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    job, sql = JOBS[name]
    assert assert_same_rows(job(spark, data_dir), data_dir, sql)


def day(n: float) -> dt.datetime:
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)


def one_pair(spark, events, messages) -> Vault:
    """A user (id 7) and a group (id 3) with these events and message times."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    ids = range(len(messages))
    return Vault(
        group_log=table([(3, 7, None, e, day(n)) for n, e in events], "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz"),
        h_users=table([(70, 7)], "hk_user_id long, user_id long"), h_groups=table([(30, 3)], "hk_group_id long, group_id long"),
        h_dialogs=table([(i, day(n)) for i, n in zip(ids, messages)], "hk_message_id long, message_ts timestamp_ntz"),
        l_groups_dialogs=table([(i, 30) for i in ids] * 2, "hk_message_id long, hk_group_id long"),
        l_user_message=table([(i, 70) for i in ids], "hk_message_id long, hk_user_id long"),
    )


def test_ties_and_long_pauses(spark):
    # Joined on day 10; left and joined again on day 20; left on day 400.
    events = [(10, "add"), (20, "leave"), (20, "add"), (400, "leave"), (400, "leave")]
    vault = one_pair(spark, events, [9, 10, 20, 399, 400, 900])
    assert tuple(talk.messages_by_membership(vault).first()) == (30, 6, 3, 2, 1, 0)
    only_left = one_pair(spark, [(5, "leave")], [1, 9])
    assert tuple(talk.messages_by_membership(only_left).first()) == (30, 2, 0, 0, 0, 2)


@pytest.mark.parametrize("events,messages,expected", [
    ([(0, "add"), (30, "leave")], [0], (3, 1, 1, 1)),
    ([(0, "add"), (5, "leave")], [5], (3, 1, 1, 0)),  # the leave isn't later than the message
    ([(0, "add"), (31, "leave")], [30], (3, 1, 1, 0)),
    ([(0, "add"), (200, "add"), (229, "leave")], [228], (3, 1, 1, 1)),  # the second join counts
    ([(0, "add")], [30.1], (3, 1, 0, 0)),
])
def test_newcomer_windows(spark, events, messages, expected):
    assert tuple(talk.newcomer_funnel(one_pair(spark, events, messages)).first()) == expected


def test_suggestions_beat_the_popular_list(spark, sf001):
    log = read_table(spark, sf001, "group_log")
    suggested = jobs.group_recommendations(spark, sf001).cache()
    _, rows = duckdb_rows(sf001, f"SELECT DISTINCT user_id, group_id FROM group_log WHERE event = 'add' AND datetime < '{jobs.KNOWN_UNTIL}'")
    joined, sizes = {}, {}
    for user, group in rows:
        joined.setdefault(user, set()).add(group)
        sizes[group] = sizes.get(group, 0) + 1
    lists = {}
    for r in suggested.collect():
        lists.setdefault(r.user_id, {})[r.rank] = r.group_id
    assert lists.keys() == joined.keys()
    for user, ranked in lists.items():
        assert sorted(ranked) == list(range(1, min(10, len(sizes) - len(joined[user])) + 1))
        assert len(set(ranked.values())) == len(ranked) and not joined[user] & set(ranked.values()) and set(ranked.values()) <= sizes.keys()
    order = sorted(sizes, key=lambda g: (-sizes[g], g))
    popular = [(u, g) for u, have in joined.items() for g in [g for g in order if g not in have][:10]]
    n, share = recommend.held_out_share(log, suggested, jobs.KNOWN_UNTIL)
    _, plain = recommend.held_out_share(log, spark.createDataFrame(popular, "user_id long, group_id long"), jobs.KNOWN_UNTIL)
    print("held-out joins", n, "suggested", share, "popular", plain)
    assert n > 0 and share >= 0.9 * plain


def test_suggestions_follow_what_others_joined_next(spark):
    # Joiners of group 1 go on to 2 and those of 11 to 12, again and again; 50 is popular with both.
    rows = []
    for user in range(4000):
        first = 1 if user % 2 else 11
        rows.append((first, user, "add", day(user % 20)))
        if user >= 40:
            rows.append((first + 1, user, "add", day(20 + user % 9)))
    log = spark.createDataFrame([(g, u, None, e, t) for g, u, e, t in rows], "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz")
    got = recommend.recommend_groups(log, "2022-02-01 00:00:00", n=1).where(F.col("user_id") < 40).collect()
    assert {(r.user_id % 2, r.group_id) for r in got} == {(0, 12), (1, 2)} and len(got) == 40
    assert recommend.recommend_groups(log, "2021-01-01 00:00:00").isEmpty()


@pytest.mark.parametrize("name", JOBS)
def test_larger_tables_are_dealt_to_more_tasks(spark, sf0001, monkeypatch, name):
    job, sql = JOBS[name]
    monkeypatch.setattr(talk, "ROWS_IN_TASK", 100)
    vault = Vault.from_dir(spark, sf0001)
    rows = vault.group_log.count() + vault.l_user_message.count()
    assert talk.authored_messages(vault).rdd.getNumPartitions() >= rows // 100
    assert assert_same_rows(job(spark, sf0001), sf0001, sql)
