"""Tests for the regression tree: leaf values, the zone-mean baseline and holdout accuracy."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from aislecast.jobs.conversion_training import train_tree_model
from aislecast.learning.tree import FEATURE_SETS, TreeModel
from aislecast.plans.training import tree_conversion_model
from aislecast.sources.tables import table_path
from tests import brute_force as brute
from tests.building import make_calendar_features, write_tables


def predictions(spark, folder, rows: list[dict]) -> dict[int, float]:
    scored_rows = tree_conversion_model(
        spark, write_tables(folder, conversion_history=rows)
    ).collect()
    latest_month = max(map(brute.month_of, rows))
    is_test = {row["feature_id"]: brute.month_of(row) == latest_month for row in rows}
    assert {row.feature_id: row.side == "test" for row in scored_rows} == is_test
    return {row.feature_id: row.prediction for row in scored_rows}


def assert_valid_tree(rows: list[dict], predicted: dict[int, float]) -> None:
    latest_month = max(map(brute.month_of, rows))
    train_rows = [row for row in rows if brute.month_of(row) < latest_month]
    zone_counts = Counter(row["zone"] for row in train_rows)
    labels_by_leaf = defaultdict(list)
    labels_by_zone = defaultdict(list)
    for row in train_rows:
        labels_by_leaf[predicted[row["feature_id"]]].append(row["label"])
        is_rare = zone_counts[row["zone"]] < 0.01 * len(train_rows)
        labels_by_zone[is_rare or row["zone"]].append(row["label"])

    def sum_squared_errors(groups: dict) -> float:
        return sum(
            (y - fmean(labels)) ** 2 for labels in groups.values() for y in labels
        )

    assert set(predicted.values()) == set(labels_by_leaf) and len(labels_by_leaf) <= 256
    assert list(labels_by_leaf) == pytest.approx(
        [fmean(labels) for labels in labels_by_leaf.values()]
    )
    assert (
        sum_squared_errors(labels_by_leaf) <= sum_squared_errors(labels_by_zone) + 1e-9
    )


def make_history_rows(n_rows: int, n_zones: int, label_fn) -> list[dict]:
    rng = random.Random(5)
    rows = []
    for feature_id in range(n_rows):
        day = date(2015, 1, 1) + timedelta(days=rng.randrange(120))
        zone = feature_id % n_zones
        row = {
            "feature_id": feature_id,
            **make_calendar_features(day),
            "zone": f"Z{zone}",
            "item_group": None,
        }
        rows.append({**row, "label": label_fn(day, zone)})
    return rows


def test_leaves_are_training_means_without_test_label_leakage(spark, awkward, tmp_path):
    rows = brute.filter_finite_rows(awkward["conversion_history"])
    predicted = predictions(spark, tmp_path / "given", rows)
    assert_valid_tree(rows, predicted)

    altered_rows = [
        {**row, "label": 9.0} if brute.month_of(row) == (2015, 2) else row
        for row in rows
    ]
    assert predictions(spark, tmp_path / "altered", altered_rows) == pytest.approx(
        predicted
    )


def test_predicts_feature_interaction_in_holdout_month(spark, tmp_path):
    rows = make_history_rows(
        900, 3, lambda day, zone: 0.9 if zone == 0 and day.weekday() >= 5 else 0.1
    )
    predicted = predictions(spark, tmp_path, rows)
    assert predicted == pytest.approx({row["feature_id"]: row["label"] for row in rows})


def test_matches_zone_means_when_greedy_splits_hit_max_depth(spark, tmp_path):
    # The zone means decay so quickly that each greedy split isolates only one zone.
    rows = make_history_rows(600, 20, lambda day, zone: 0.4**zone)
    predicted = predictions(spark, tmp_path, rows)
    assert_valid_tree(rows, predicted)
    assert predicted == pytest.approx(
        {row["feature_id"]: row["label"] for row in rows}, abs=1e-7
    )


def test_single_month_of_history_returns_no_predictions(spark, tmp_path):
    rows = [
        row
        for row in make_history_rows(50, 2, lambda day, zone: 0.5)
        if row["month"] == 1
    ]
    assert tree_conversion_model(
        spark, write_tables(tmp_path, conversion_history=rows)
    ).isEmpty()


def test_single_training_row_gives_constant_prediction(spark, tmp_path):
    rows = [
        {
            "feature_id": month,
            **make_calendar_features(date(2015, month, 1)),
            "zone": zone,
            "label": month / 4,
        }
        for month, zone in ((1, "TV"), (2, "Unseen"))
    ]
    assert predictions(spark, tmp_path, rows) == {1: 0.25, 2: 0.25}


def test_saved_tree_includes_training_metadata(spark, tmp_path, caplog):
    rows = make_history_rows(600, 20, lambda day, zone: 0.4**zone)
    features_path = table_path(
        write_tables(tmp_path, conversion_history=rows), "conversion_history"
    )
    train_tree_model(spark, features_path, f"{tmp_path}/tree", min_share=0.01)
    saved_model = TreeModel.load(spark, f"{tmp_path}/tree")
    assert (
        saved_model.growth in list(FEATURE_SETS)[1:] and saved_model.min_share == 0.01
    )
    assert "worse than the zone means" in caplog.text
