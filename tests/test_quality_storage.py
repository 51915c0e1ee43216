"""Integrity checks, raw-field typing and storage layouts."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import quality, reports, storage

CASES = [
    (quality.missing_to_null, quality.MISSING_TO_NULL_SQL),
    (quality.nullable_int, quality.NULLABLE_INT_SQL),
    (quality.check_max_length, quality.CHECK_MAX_LENGTH_SQL),
    (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (quality.link_duplicate_repair, quality.LINK_DUPLICATE_REPAIR_SQL),
    (storage.staging_refresh, storage.STAGING_SQL),
    (storage.append_select, storage.APPEND_SELECT_SQL),
    (storage.write_clustered, storage.STAGING_SQL),
    (storage.write_date_partitioned, storage.WRITE_DATE_PARTITIONED_SQL),
    (storage.compact_calendar, storage.COMPACT_CALENDAR_SQL),
    (storage.report_export, reports.GROUP_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_report_export_keeps_order(spark, sf0001):
    assert_same_rows(storage.report_export(spark, sf0001), sf0001, reports.GROUP_CONVERSION_SQL, ordered=True)
