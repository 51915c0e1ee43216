"""Conversion reports and group rankings against plain SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import reports

ORDERED = [
    (reports.group_conversion, reports.GROUP_CONVERSION_SQL),
    (reports.group_conversion_all_groups, reports.GROUP_CONVERSION_ALL_GROUPS_SQL),
    (reports.user_group_messages, reports.USER_GROUP_MESSAGES_SQL),
    (reports.user_group_log, reports.USER_GROUP_LOG_SQL),
    (reports.oldest_groups, reports.OLDEST_GROUPS_SQL),
    (reports.bottom_n, reports.BOTTOM_N_SQL),
    (reports.sort_desc, reports.SORT_DESC_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_report_matches_sql_in_order(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_join_metrics(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(reports.join_metrics(spark, data_dir), data_dir, reports.JOIN_METRICS_SQL)
