"""Tests for zone sales model training, validation and reports against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, desc

from aislecast.jobs import zone_training
from aislecast.learning.models import load_model
from aislecast.learning.solvers import FULL_DESCENT, HOLDOUT_DESCENT
from aislecast.learning.validation import assign_random_split, search_penalties
from aislecast.plans import features, snapshots, training
from aislecast.plans.inputs import CHAIN_CLEANING_RULES, SEED
from aislecast.schemas import ZONE_FEATURES, ZONE_FIELDS
from aislecast.sources.tables import table_path
from tests import brute_force as brute
from tests.building import make_df
from tests.comparing import assert_rows_equal, fetch_records, rows_of


@pytest.fixture(scope="module")
def kept(awkward):
    return brute.clean_zone_rows(awkward["zone_history"])[0]


@pytest.fixture(scope="module")
def validation(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("validation"))
    history_path = table_path(awkward_dir, "zone_history")
    result = zone_training.validate_zone_model(
        spark, history_path, output_dir, seed=SEED, rules=CHAIN_CLEANING_RULES
    )
    return result, output_dir


@pytest.fixture(scope="module")
def splits(validation, kept):
    """Map each holdout round to its train/test assignments by feature id and its reference fit."""
    assignments = defaultdict(dict)
    for row in validation[0].predictions.collect():
        assignments[row.round_no][row.feature_id] = row.side
    initial_weights = dict.fromkeys(brute.vocabulary(kept, ZONE_FIELDS), 0.0)
    train_rows_by_round = {
        n: [r for r in kept if assignments[n][r["feature_id"]] == "train"]
        for n in range(1, 6)
    }
    return {
        round_no: (
            assignments[round_no],
            brute.fit_gradient_descent(
                train_rows, ZONE_FIELDS, HOLDOUT_DESCENT, "z", initial_weights
            ),
        )
        for round_no, train_rows in train_rows_by_round.items()
    }


def with_predicted_sales(history: list[dict]) -> list[dict]:
    rows, mean, std = brute.clean_zone_rows(history)
    predicted = (
        brute.fit_gradient_descent(rows, ZONE_FIELDS, FULL_DESCENT, "z").predict(rows)
        * std
        + mean
    )
    return [{**row, "predicted": value} for row, value in zip(rows, predicted.tolist())]


def mean_prediction_error(
    rows: list[dict], numerator_col: str, denominator_col: str
) -> float | None:
    relative_errors = [
        abs(1 - row[numerator_col] / row[denominator_col])
        for row in rows
        if row[denominator_col] != 0
    ]
    return sum(relative_errors) / len(relative_errors) if relative_errors else None


def test_cleaning_saves_label_scale_computed_from_all_rows(
    spark, awkward, awkward_dir, tmp_path
):
    zone_training.clean_zone_features(
        spark, table_path(awkward_dir, "zone_history"), str(tmp_path)
    )
    expected_scale = brute.clean_zone_rows(awkward["zone_history"])[1:]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/label_scale"), [expected_scale])


def test_training_saves_weights_and_scale_and_reports_error(
    spark, awkward, awkward_dir, tmp_path
):
    rows, mean, std = brute.clean_zone_rows(awkward["zone_history"])
    history_path = table_path(awkward_dir, "zone_history")
    result = zone_training.train_zone_model(
        spark, history_path, str(tmp_path), rules=CHAIN_CLEANING_RULES
    )

    model = load_model(spark, f"{tmp_path}/model", "zone_z")
    assert (model.scale.mean, model.scale.std) == pytest.approx((mean, std))
    expected = brute.fit_gradient_descent(rows, ZONE_FIELDS, FULL_DESCENT, "z").table()
    assert_rows_equal(model.weight_table(with_intercept=True), expected)
    error = mean_prediction_error(
        with_predicted_sales(awkward["zone_history"]), "predicted", "label"
    )
    assert_rows_equal(
        result.errors.select("n_scored", "error_vs_actual"), [(len(rows), error)]
    )


def test_training_on_sample_data(spark, sample_dir):
    rows = brute.clean_zone_rows(fetch_records(sample_dir, "FROM zone_history"))[0]
    expected = brute.fit_gradient_descent(rows, ZONE_FIELDS, FULL_DESCENT, "z").table()
    assert_rows_equal(training.train_zone_model_job(spark, sample_dir), expected)


def test_error_report(spark, awkward, awkward_dir):
    groups = defaultdict(list)
    for row in with_predicted_sales(awkward["zone_history"]):
        day = f"{row['month']} - {row['day_of_month']}"
        for key in (("all", None), ("zone", row["zone"]), ("day", day)):
            groups[key].append(row)
    expected = [
        (
            *key,
            len(rows),
            mean_prediction_error(rows, "predicted", "label"),
            mean_prediction_error(rows, "label", "predicted"),
        )
        for key, rows in groups.items()
    ]
    assert_rows_equal(training.zone_error_report_job(spark, awkward_dir), expected)


def test_snapshots_to_zone_report_pipeline(spark, awkward_dir):
    feature_rows = fetch_records(
        awkward_dir, snapshots.ALL_STATUS_ZONE_FEATURES_JOB_SQL
    )
    columns = (*ZONE_FIELDS, "label", "predicted")
    expected = [
        tuple(row[name] for name in columns)
        for row in with_predicted_sales(feature_rows)
    ]
    assert expected
    assert_rows_equal(
        training.snapshots_to_zone_report_job(spark, awkward_dir), expected
    )


def test_holdout_predictions_and_errors(validation, splits, kept):
    expected, errors = [], []
    for round_no, (assignments, fit) in splits.items():
        rows = [{**row, "p": p} for row, p in zip(kept, fit.predict(kept).tolist())]
        error = mean_prediction_error(
            [row for row in rows if assignments[row["feature_id"]] == "test"], "z", "p"
        )
        errors.append(error)
        expected += [
            (
                round_no,
                row["feature_id"],
                row["z"],
                assignments[row["feature_id"]],
                row["p"],
                error,
            )
            for row in rows
        ]
    assert len(set(errors)) == 5
    assert_rows_equal(validation[0].predictions, expected)
    counts, edges = (values.tolist() for values in np.histogram(errors, 10))
    assert_rows_equal(
        validation[0].error_histogram, list(zip(range(10), edges, edges[1:], counts))
    )


def test_holdout_weights_use_validation_splits(spark, awkward_dir, validation, splits):
    expected = [
        (round_no, *row[:3])
        for round_no, (_, fit) in splits.items()
        for row in fit.table()
    ]
    assert_rows_equal(training.holdout_weights(spark, awkward_dir), expected)
    saved_model = load_model(spark, f"{validation[1]}/models", 3)
    assert_rows_equal(
        saved_model.weight_table(with_intercept=True), splits[3][1].table()
    )


def test_weight_stability(spark, awkward_dir, splits):
    expected = []
    for feature in splits[1][1].weights:
        weights = np.array([fit.weights[feature] for _, fit in splits.values()])
        has_stable_sign = bool((weights > 0).all() or (weights < 0).all())
        expected.append(
            (*feature, float(weights.mean()), float(weights.std()), has_stable_sign)
        )
    assert_rows_equal(training.holdout_weight_stability(spark, awkward_dir), expected)


def test_penalty_search(spark, awkward_dir, kept):
    latest_month = max(map(brute.month_of, kept))
    train_rows = [row for row in kept if brute.month_of(row) < latest_month]
    test_rows = [row for row in kept if brute.month_of(row) == latest_month]
    scores = []
    for penalty in training.PENALTIES:
        fit = brute.fit_least_squares(train_rows, ZONE_FIELDS, "z", penalty)
        errors = [
            brute.rmse(fit.predict(rows) - brute.column(rows, "z"))
            for rows in (train_rows, test_rows)
        ]
        scores.append((penalty, len(train_rows), len(test_rows), *errors))
    min_test_rmse = min(score[-1] for score in scores)
    expected = [(*score, score[-1] == min_test_rmse) for score in scores]
    assert_rows_equal(training.ridge_penalty_search(spark, awkward_dir), expected, 1e-8)


def test_split_ratio_holds_within_each_zone(spark, sample_dir):
    split_df = features.train_test_split(spark, sample_dir)
    counts_df = split_df.rollup("zone").agg(
        count("*"), count_if(col("side") == "train")
    )
    for _, n_rows, n_train in counts_df.collect():
        assert n_rows < 100 or abs(n_train - 0.7 * n_rows) < 4 * math.sqrt(
            0.21 * n_rows
        )


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    ids_df = spark.range(20_000)

    def get_train_ids(df, seed, split_weights=(7, 3)):
        return set(
            rows_of(
                df.filter(assign_random_split(["id"], seed, split_weights) == "train")
            )
        )

    baseline_ids = get_train_ids(ids_df, 1)
    assert get_train_ids(ids_df.orderBy(desc("id")).repartition(3), 1) == baseline_ids
    assert len(baseline_ids & get_train_ids(ids_df, 2)) / 20_000 == pytest.approx(
        0.49, abs=0.015
    )
    assert len(get_train_ids(ids_df, 1, (1, 9))) / 20_000 == pytest.approx(
        0.1, abs=0.01
    )
    with pytest.raises(ValueError):
        assign_random_split(["id"], 1, (0, 0))


def test_penalty_search_breaks_ties_by_largest_penalty(spark, kept):
    latest_month = max(map(brute.month_of, kept))
    rows = [
        row if brute.month_of(row) == latest_month else {**row, "label": 0.3}
        for row in kept
    ]
    features_df = make_df(spark, rows, ZONE_FEATURES)
    scores_df = search_penalties(features_df, ZONE_FIELDS, "label", training.PENALTIES)
    assert_rows_equal(scores_df.filter("best").select("penalty"), [(0.8,)])
    assert scores_df.filter("NOT best").count() == 3
