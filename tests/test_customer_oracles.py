"""RFM and cohort queries equal SQL statements of the same definitions (DuckDB)."""

from __future__ import annotations

import pytest

from shopcast.operators import customers
from shopcast.plans import customers as plans
from tests.oracle import assert_matches

CASES = {
    "rfm_segmentation_job": (plans.rfm_segmentation_job, customers.RFM_SEGMENTATION_SQL),
    "rfm_summary": (plans.rfm_summary, customers.RFM_SUMMARY_SQL),
    "cohort_retention": (plans.cohort_retention, customers.COHORT_RETENTION_SQL),
    "retention_curve": (plans.retention_curve, customers.RETENTION_CURVE_SQL),
    "cohort_matrix": (plans.cohort_matrix, customers.COHORT_MATRIX_SQL),
    "activation_by_channel": (plans.activation_by_channel, customers.ACTIVATION_BY_CHANNEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert_matches(run(spark, root), sql, root)
