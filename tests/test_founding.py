"""Registration gaps and writer cohorts against plain SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from vaultline.jobs import founding


@pytest.mark.parametrize("job,sql", [
    (founding.hub_registration_gaps, founding.HUB_REGISTRATION_GAPS_SQL),
    (founding.writer_cohorts, founding.WRITER_COHORTS_SQL),
], ids=["gaps", "cohorts"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql)
