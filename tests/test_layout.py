"""A stored log whose files can be skipped by group as well as by day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultline.plans.storage import STAGING_COLUMNS, Warehouse, file_ranges, write_group_day_layout
from vaultline.sources.tables import read_table


@pytest.mark.parametrize("hot", [False, True], ids=["given", "hot group"])
def test_filters_read_few_files(spark, sf001, scratch, hot):
    log = read_table(spark, sf001, "group_log").select(*STAGING_COLUMNS)
    if hot:
        log = log.withColumn("group_id", F.when(F.col("user_id") % 3 == 0, 100).otherwise(F.col("group_id")))
    wh = Warehouse(spark, scratch)
    write_group_day_layout(wh, log.limit(10), "log")
    stored = write_group_day_layout(wh, log, "log")  # replaces the first
    assert stored.exceptAll(log).isEmpty() and log.exceptAll(stored).isEmpty()
    files, n = file_ranges(stored).collect(), log.count()
    assert 50 <= len(files) <= 100 and sum(f.n_rows for f in files) == n
    assert max(f.n_rows for f in files) <= 0.05 * n
    for column, low, high in (("group_id", "min_group_id", "max_group_id"), (F.to_date("datetime"), "min_date", "max_date")):
        counts = log.groupBy(F.col(column).alias("v") if isinstance(column, str) else column.alias("v")).count().collect()
        read = sum(r["count"] * sum(f[low] <= r.v <= f[high] for f in files) for r in counts) / n / len(files)
        assert read <= 1 / 3, column


def test_empty_log(spark, sf001, scratch):
    log = read_table(spark, sf001, "group_log").limit(0)
    assert file_ranges(write_group_day_layout(Warehouse(spark, scratch), log, "log")).isEmpty()
