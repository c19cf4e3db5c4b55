"""Test that every plan expressible in SQL returns the same result as its reference query."""

import pytest

from mastline.plans.statements import load_statements
from mastline.runtime import session_settings
from tests.support import PLANS, STRESS_CONFIG, assert_matches_sql, run_selected_cases

STATEMENTS = load_statements()

# These plans report on calendar periods or columns, so they return rows even for empty input tables.
PLANS_WITH_ROWS_ON_EMPTY_INPUT = {
    "numeric_validation",
    "partition_coverage",
    "partition_maintenance",
}

# These plans are tested separately against brute-force implementations, error bounds or held-out data.
PLANS_WITHOUT_SQL = {
    "hotspots_incremental",
    "hotspot_backlog_review",
    "complaint_proximity_clusters",
    "site_repair_plan",
    "approx_hotspot_threshold",
    "approx_site_subscribers",
    "approx_call_duration_quantiles",
    "approx_heavy_hitters",
    "call_drop_risk_model",
    "site_load_forecast",
    "site_usage_profiles",
    "device_class_inference",
}


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def data(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, data):
    """Compare plans with their SQL. For "rough" data, disable broadcasts and treat most subscribers as hot keys."""
    data_dir = request.getfixturevalue(f"{data}_dir")

    def compare_with_sql(name):
        return assert_matches_sql(
            PLANS[name](spark, data_dir), data_dir, STATEMENTS[name]
        )

    with session_settings(spark, STRESS_CONFIG if data == "rough" else {}):
        return run_selected_cases(request, compare_with_sql, data=data)


@pytest.mark.parametrize("name", [name for name in PLANS if name in STATEMENTS])
def test_plan_matches_reference_sql(comparisons, data, name):
    row_count = comparisons[name].result()
    assert (row_count == 0) == (
        data == "empty" and name not in PLANS_WITH_ROWS_ON_EMPTY_INPUT
    )


@pytest.mark.parametrize(
    "name", sorted(PLANS_WITHOUT_SQL - {"approx_hotspot_threshold"})
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
