"""Vault loads, lookups and column operations against plain SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import vault

CASES = [
    (vault.hash_key, vault.HASH_KEY_SQL),
    (vault.load_link, vault.LOAD_LINK_SQL),
    (vault.load_satellite, vault.LOAD_SATELLITE_SQL),
    (vault.link_history, vault.LINK_HISTORY_SQL),
    (vault.hub_lookup, vault.HUB_LOOKUP_SQL),
    (vault.link_lookup, vault.LINK_LOOKUP_SQL),
    (vault.cohort_semi_join, vault.COHORT_SEMI_JOIN_SQL),
    (vault.link_traverse, vault.LINK_TRAVERSE_SQL),
    (vault.distinct_pairs, vault.DISTINCT_PAIRS_SQL),
    (vault.count_distinct_by, vault.COUNT_DISTINCT_BY_SQL),
    (vault.project_rename, vault.PROJECT_RENAME_SQL),
    (vault.filter_event, vault.FILTER_EVENT_SQL),
    (vault.timestamp_to_date, vault.TIMESTAMP_TO_DATE_SQL),
    (vault.calendar_bucket, vault.CALENDAR_BUCKET_SQL),
    (vault.ratio, vault.RATIO_SQL),
    (vault.loaded_row_count, vault.LOADED_ROW_COUNT_SQL),
    (vault.hash_collision_check, vault.HASH_COLLISION_CHECK_SQL),
    (vault.load_reconciliation, vault.LOAD_RECONCILIATION_SQL),
    (vault.vault_integrity_report, vault.VAULT_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_vault_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_vault_sql_equals_report(spark, sf0001):
    from vaultline.jobs import reports

    assert_same_rows(vault.vault_sql(spark, sf0001), sf0001, reports.GROUP_CONVERSION_SQL, ordered=True)
