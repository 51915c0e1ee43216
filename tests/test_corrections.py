"""Joiners under added and withdrawn rows, and joiners of any period from stored sketches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from vaultline.jobs import history
from vaultline.plans.corrections import JOINERS, CorrectedJoiners
from vaultline.plans.joiner_sketches import JoinerSketches
from vaultline.sources.tables import read_table

CHANGES = "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz, copies long"

EXACT_REACH_SQL = """
WITH adds AS (SELECT group_id, user_id, date_trunc('month', datetime)::DATE AS month FROM group_log WHERE event = 'add'),
months AS (SELECT DISTINCT group_id, month FROM adds)
SELECT m.group_id, m.month, n_months, count(DISTINCT user_id) AS n
FROM months m CROSS JOIN (VALUES (1), (3), (12)) v(n_months)
JOIN adds a ON a.group_id = m.group_id AND a.month <= m.month AND a.month > m.month - to_months(n_months::INTEGER)
GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_corrections_match_a_full_computation(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert assert_same_rows(history.conversion_corrections(spark, data_dir), data_dir, history.CONVERSION_CORRECTIONS_SQL)


def test_joiners_after_random_batches(spark, scratch):
    made, copies, stored = random.Random(4), Counter(), CorrectedJoiners(spark, scratch)
    for batch in range(5):
        rows = []
        for _ in range(60):
            row = (made.randint(1, 3), made.randint(1, 8), made.choice([None, 7]), made.choice(["add", "add", "leave"]), dt.datetime(2024, 1, made.randint(1, 2)))
            n = made.choice([1, 1, -1]) if batch else 1
            copies[row] += n
            rows.append((*row, n))
        changes = spark.createDataFrame(rows, CHANGES)
        stored = CorrectedJoiners(spark, scratch)  # as after a restart
        stored.apply(f"batch {batch}", changes, first=not batch)
        stored.apply(f"batch {batch}", changes)
        now = stored._dataset("joiners", JOINERS).groupBy("group_id", "user_id").agg(F.sum("change").alias("n")).where("n != 0")
        assert {(r.group_id, r.user_id, r.n) for r in now.collect()} == {(g, u, 1) for (g, u, _, e, _), n in copies.items() if e == "add" and n > 0}


def test_sketches_of_new_days_add_up(spark, sf001, scratch):
    log, sketches = read_table(spark, sf001, "group_log"), JoinerSketches(spark, scratch)
    late = F.pmod(F.xxhash64("user_id", "datetime"), F.lit(3)) == 0
    sketches.add("most", log.where(~late))
    before = {r.path for r in spark.read.parquet(f"{scratch}/sketches").select(F.input_file_name().alias("path")).distinct().collect()}
    for _ in range(2):  # the second time changes nothing
        sketches.add("late rows and some again", log.where(late | (F.col("group_id") % 2 == 0)))
    after = {r.path for r in spark.read.parquet(f"{scratch}/sketches").select(F.input_file_name().alias("path")).distinct().collect()}
    assert before < after
    first, last = dt.date(2021, 2, 10), dt.date(2021, 5, 3)
    day = F.to_date("datetime")
    exact = log.where((F.col("event") == "add") & day.between(first, last)).groupBy("group_id").agg(F.count_distinct("user_id").alias("n"))
    exact, found = dict(exact.collect()), dict(sketches.between(first, last).collect())
    assert found.keys() == exact.keys() and exact
    assert all(abs(found[g] - n) <= 0.05 * n for g, n in exact.items())
