"""Tests for physical plans: column pruning, predicate pushdown, shuffle counts, no Python UDFs."""

import re

import pytest

from aislecast.operators import measuring
from aislecast.operators.snapshots import flatten
from aislecast.plans import (
    accuracy,
    features,
    feed,
    inputs,
    journeys,
    logs,
    scoring,
    snapshots,
)


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_snapshot_filters_are_pushed_down(spark, sample_dir, explain):
    source_df = inputs.get_snapshot_source(sample_dir).read(spark)
    plan = explain(
        flatten(source_df, sold_only=True, **inputs.QUARTER).select("serial")
    )
    pushed_filters, read_schema = (
        re.search(rf"{name}: .*", plan)[0] for name in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "value.groupId,3",
        "status.value,Sold",
        "OrEqual(time",
        "LessThan(time",
    ):
        assert predicate in pushed_filters
    assert "serialNumber" in read_schema and "zone" not in read_schema


def test_conversion_features_use_single_scan_and_no_join(spark, sample_dir, explain):
    plan = explain(feed.conversion_features(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "brand" not in read_schema and "received_at" not in read_schema
    assert "partial_min" in plan and "Join" not in plan and count_shuffles(plan) == 3


def test_presence_shuffles_exclude_hash_and_read_id(spark, sample_dir, explain):
    plan = explain(journeys.presence_by_current_zone(spark, sample_dir))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert len(shuffle_inputs) == count_shuffles(plan) > 0
    assert not any(re.search("hash|read_id", columns) for columns in shuffle_inputs)


def test_worst_predictions_are_limited_before_shuffle(spark, sample_dir, explain):
    plan = explain(accuracy.worst_predictions_per_zone(spark, sample_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_lines_are_split_only_once(spark, sample_dir, explain):
    # One split for the log lines and one for the few headers they are compared against.
    assert explain(logs.parse_read_log(spark, sample_dir)).count("split(") == 2


@pytest.mark.parametrize(
    "plan, most_shuffles",
    [
        (logs.parse_read_log, 0),
        (
            lambda spark, data_dir: inputs.build_zone_cleaning(
                spark, data_dir
            ).kept_rows(),
            0,
        ),
        (features.one_hot_training_table, 0),
        (scoring.zone_prediction_report, 0),
        (scoring.decoded_prediction_report, 0),
        (accuracy.error_summary, 2),
        (feed.rolling_week_conversion, 3),
        (snapshots.gap_filled_zone_features, 3),
        (journeys.presence_by_current_zone, 4),
    ],
)
def test_plans_avoid_python_udfs_and_extra_shuffles(
    spark, sample_dir, explain, plan, most_shuffles
):
    plan_text = explain(plan(spark, sample_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_text)
    assert count_shuffles(plan_text) <= most_shuffles


@pytest.mark.parametrize(
    "plan", [journeys.zone_stays, journeys.zone_transitions, journeys.reversed_sales]
)
def test_journey_report_final_plan_has_single_scan(spark, sample_dir, explain, plan):
    plan_text = explain(plan(spark, sample_dir))
    assert "_carried" in plan_text and plan_text.count("ReadSchema") == 1


@pytest.mark.parametrize(
    "plan", [feed.reads_with_final_group, logs.read_log_file_audit]
)
def test_fact_table_is_not_checkpointed(
    spark, sample_dir, nothing_broadcast, monkeypatch, plan
):
    checkpointed_dfs = []
    original_checkpoint = measuring.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(measuring, "checkpoint", checkpoint_spy)
    result_df = plan(spark, sample_dir)
    (source_path,) = result_df.inputFiles()
    assert (
        max(df.count() for df in checkpointed_dfs)
        < spark.read.parquet(source_path).count() / 4
    )
