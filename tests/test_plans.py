"""Check plans against reference SQL on sample, edge-case and empty data, and at low size limits."""

import sys

import pytest

from aislecast.plans.catalog import PLANS
from tests.comparing import assert_matches_sql

SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


def assert_plan_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL[name])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL)
def test_plan_matches_reference_sql(spark, request, name, data):
    assert_plan_matches_sql(spark, request.getfixturevalue(data), name)


@pytest.mark.parametrize(
    "name",
    [
        "clean_zone_features_job",
        "decoded_prediction_report",
        "forecast_job",
        "read_log_file_audit",
        "reads_with_final_group",
        "refresh_conversion_rates",
        "unseen_feature_values",
    ],
)
def test_plan_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_broadcast, name
):
    assert_plan_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", ["feature_vocabulary", "forecast_job"])
def test_plan_matches_sql_when_vocabulary_exceeds_task_limit(
    spark, sample_dir, small_tasks, name
):
    assert_plan_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", sorted(set(PLANS) - {"warm_start_retrain"}))
def test_plan_handles_empty_input(spark, empty_dir, name):
    if name in SQL:
        assert_plan_matches_sql(spark, empty_dir, name)
    else:
        expected_count = 1 if name == "zone_training_error" else 0
        assert PLANS[name](spark, empty_dir).count() == expected_count
