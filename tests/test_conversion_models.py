"""Tests for the conversion models against a brute-force reference and MLlib's gradient descent."""

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql.functions import col, lit

from aislecast import schemas
from aislecast.errors import BadInputError
from aislecast.jobs import conversion_training
from aislecast.learning.models import FittedModels, load_model
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import (
    DEPLOYED_DESCENT,
    FULL_DESCENT,
    HOLDOUT_DESCENT,
    Descent,
    LeastSquares,
    loss_curves,
)
from aislecast.learning.vocabulary import one_hot_encode
from aislecast.plans import features, inputs, training
from aislecast.schemas import CONVERSION_FIELDS
from aislecast.session import TASK_ROWS_KEY, preferred_settings
from aislecast.sources.tables import table_path
from tests import brute_force as brute
from tests.building import make_df, write_tables
from tests.comparing import assert_rows_equal, fetch_records, rows_of


@pytest.fixture(scope="module")
def examples(awkward):
    return brute.filter_finite_rows(awkward["conversion_history"])


@pytest.fixture(scope="module")
def saved_weights(awkward):
    weight_rows = [
        row for row in awkward["saved_weights"] if row["model"] == "conversion"
    ]
    return {(row["field"], row["value"]): row["weight"] for row in weight_rows}


def assert_fits_match_reference(
    fitted, rows_by_store: dict[int, list[dict]], descent: Descent
) -> None:
    fits = {
        store: brute.fit_gradient_descent(rows, CONVERSION_FIELDS, descent)
        for store, rows in rows_by_store.items()
    }
    for fit in fits.values():
        fit.weights.setdefault(brute.INTERCEPT, 0.0)
    assert_rows_equal(
        fitted.drop("curve"),
        [(store, *row) for store, fit in fits.items() for row in fit.table()],
    )
    assert_rows_equal(
        loss_curves(fitted),
        [
            (store, t, *point)
            for store, fit in fits.items()
            for t, point in enumerate(fit.curve, 1)
        ],
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_deployed_model_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = brute.filter_finite_rows(fetch_records(data_dir, "FROM conversion_history"))
    expected = brute.fit_gradient_descent(rows, CONVERSION_FIELDS, DEPLOYED_DESCENT)
    assert_rows_equal(
        training.train_conversion_model_job(spark, data_dir), expected.table()
    )


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0")
@pytest.mark.parametrize(
    "descent", [Descent(6, 0.25), Descent(40, 0.004, intercept=True)]
)
def test_gradient_descent_matches_mllib(spark, examples, descent):
    vocabulary = brute.vocabulary(examples, CONVERSION_FIELDS)
    vectors = brute.build_design_matrix(examples, CONVERSION_FIELDS, vocabulary)
    points = [
        LabeledPoint(row["label"], vector) for row, vector in zip(examples, vectors)
    ]
    model = LinearRegressionWithSGD.train(
        spark.sparkContext.parallelize(points, 1),
        descent.iterations,
        descent.step,
        intercept=descent.intercept,
    )
    expected = [
        (*feature, float(weight)) for feature, weight in zip(vocabulary, model.weights)
    ]

    df = make_df(spark, examples, schemas.CONVERSION_FEATURES)
    fitted = descent.fit(Moments.of(df, CONVERSION_FIELDS, lit(0)))
    weights = fitted.select("field", "value", "weight")
    assert_rows_equal(weights, [*expected, (*brute.INTERCEPT, model.intercept)])


def test_single_iteration_matches_hand_computed_values(spark, tmp_path):
    rows = [
        (1, 1, 2016, 1, 1, 5, 1, "Audio", "G2", 0.5),
        (2, 1, 2016, 1, 1, 6, 2, "TV", "G1", 0.5),
    ]
    df = make_df(spark, rows, schemas.CONVERSION_FEATURES)
    df.write.parquet(f"{tmp_path}/features")
    model = conversion_training.train_conversion_model(
        spark, f"{tmp_path}/features", f"{tmp_path}/model", iterations=1
    )
    encoded = one_hot_encode(model.predict(df), model.weights.rows, model.fields)
    assert_rows_equal(
        encoded.select("zone", "prediction", "width", "positions"),
        [
            ("Audio", 0.625, 22, [0, 1, 13, 14, 16, 18, 21]),
            ("TV", 0.625, 22, [0, 1, 13, 15, 17, 19, 20]),
        ],
    )


def test_saved_vocabulary_round_trips_encoded_features(spark, awkward_dir, tmp_path):
    history_path = table_path(awkward_dir, "conversion_history")
    model = conversion_training.train_conversion_model(
        spark, history_path, f"{tmp_path}/model"
    )
    points = features.one_hot_training_table(spark, awkward_dir)
    decoded = model.score_encoded(points.withColumnRenamed("feature_id", "point_id"))
    scored = model.score(inputs.read_conversion_examples(spark, awkward_dir))
    expected = scored.select("feature_id", *CONVERSION_FIELDS, "actual", "predicted")
    assert_rows_equal(decoded, expected)

    with pytest.raises(FileExistsError):
        conversion_training.train_conversion_model(
            spark, history_path, f"{tmp_path}/model"
        )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_least_squares_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = brute.filter_finite_rows(
        fetch_records(data_dir, "FROM conversion_history")
    )
    predictions = brute.fit_least_squares(examples, CONVERSION_FIELDS).predict(examples)
    expected = [
        (row["feature_id"], row["label"], p)
        for row, p in zip(examples, predictions.tolist())
    ]
    assert_rows_equal(
        training.least_squares_conversion_fit(spark, data_dir), expected, 1e-6
    )


def test_loss_curves(spark, awkward_dir, examples):
    expected = [
        (name, t, *point)
        for name, descent in {
            "deployed": DEPLOYED_DESCENT,
            "full": FULL_DESCENT,
            "holdout": HOLDOUT_DESCENT,
        }.items()
        for t, point in enumerate(
            brute.fit_gradient_descent(examples, CONVERSION_FIELDS, descent).curve, 1
        )
    ]
    assert_rows_equal(training.descent_loss_curves(spark, awkward_dir), expected)


def test_warm_start_requires_saved_model(spark, awkward, tmp_path):
    dir_without_models = write_tables(
        tmp_path, conversion_history=awkward["conversion_history"]
    )
    with pytest.raises(LookupError):
        training.warm_start_retrain(spark, dir_without_models)


def test_warm_start(spark, awkward_dir, examples, saved_weights):
    fit = brute.fit_gradient_descent(
        examples, CONVERSION_FIELDS, DEPLOYED_DESCENT, start=saved_weights
    )
    expected = [(f, v, saved_weights.get((f, v)), *rest) for f, v, *rest in fit.table()]
    assert fit.weights["zone", "Closed"] == saved_weights["zone", "Closed"]
    assert_rows_equal(training.warm_start_retrain(spark, awkward_dir), expected)


def test_warm_start_on_empty_input_preserves_weights(spark, empty_dir, saved_weights):
    expected = [
        (*feature, weight, weight, 0) for feature, weight in saved_weights.items()
    ]
    assert_rows_equal(training.warm_start_retrain(spark, empty_dir), expected)


def test_trains_one_model_per_store(spark, awkward_dir, examples, tmp_path):
    fits = {
        store: brute.fit_gradient_descent(
            [row for row in examples if row["store_id"] == store],
            CONVERSION_FIELDS,
            DEPLOYED_DESCENT,
        )
        for store in (1, 2, 3)
    }
    history_path = table_path(awkward_dir, "conversion_history")
    model_dir = f"{tmp_path}/stores"
    assert_rows_equal(
        conversion_training.train_store_models(spark, history_path, model_dir),
        [(store, *row) for store, fit in fits.items() for row in fit.table()],
    )
    assert_rows_equal(load_model(spark, model_dir, 2).weight_table(), fits[2].table())
    with pytest.raises(LookupError):
        load_model(spark, model_dir, 4)


def test_store_models_reject_null_store_id(spark, examples, tmp_path):
    data_dir = write_tables(
        tmp_path, conversion_history=[{**examples[0], "store_id": None}]
    )
    with pytest.raises(BadInputError, match="store_id"):
        training.per_store_conversion_models(spark, data_dir)


@pytest.mark.parametrize("descent", [DEPLOYED_DESCENT, HOLDOUT_DESCENT])
def test_small_and_large_store_fits_match_reference(spark, examples, descent):
    rows_by_store = {
        store: [row for row in examples if row["store_id"] == store]
        for store in (1, 2, 3)
    }
    assert len(rows_by_store[2]) < 150 < len(rows_by_store[1])
    df = make_df(spark, examples, schemas.CONVERSION_FEATURES)
    fitted = descent.fit_each(df, CONVERSION_FIELDS, col("store_id"), few_rows=150)
    assert_fits_match_reference(fitted, rows_by_store, descent)


def test_backtest(spark, awkward_dir, examples):
    expected = []
    for month in sorted({brute.month_of(row) for row in examples})[1:]:
        train = [row for row in examples if brute.month_of(row) < month]
        test = [row for row in examples if brute.month_of(row) == month]
        fit = brute.fit_gradient_descent(train, CONVERSION_FIELDS, DEPLOYED_DESCENT)
        labels = brute.column(test, "label")
        residuals = fit.predict(test) - labels
        baseline_rmse = brute.rmse(labels - brute.column(train, "label").mean())
        metrics = (
            brute.rmse(residuals),
            float(np.abs(residuals).mean()),
            baseline_rmse,
        )
        expected.append((*month, len(train), len(test), len(fit.curve), *metrics))
    assert_rows_equal(training.monthly_backtest(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "descent", [Descent(3, 0.25), Descent(50, 0.5, True, tolerance=0.1)]
)
def test_model_exceeding_task_row_limit_uses_distributed_fit(spark, examples, descent):
    rows_by_store = {1: examples, 2: examples[:2]}
    rows = [
        {**row, "store_id": store}
        for store, store_rows in rows_by_store.items()
        for row in store_rows
    ]
    df = make_df(spark, rows, schemas.CONVERSION_FEATURES)
    with preferred_settings(spark, {TASK_ROWS_KEY: "200"}):
        fitted = descent.fit(Moments.of(df, CONVERSION_FIELDS, col("store_id")))
    assert_fits_match_reference(fitted, rows_by_store, descent)


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_distributed_least_squares_matches_reference(
    spark, examples, small_tasks, penalty
):
    fields = ("year", "week_of_month")
    df = make_df(spark, examples, schemas.CONVERSION_FEATURES)
    solver = LeastSquares(penalty, intercept=penalty > 0)
    models = FittedModels(solver.fit(Moments.of(df, fields, lit(0))), fields)
    scored = models.predict(df.withColumn("model", lit(0)))
    predictions = brute.fit_least_squares(examples, fields, penalty=penalty).predict(
        examples
    )
    assert_rows_equal(
        rows_of(scored.select("feature_id", "prediction")),
        list(zip(brute.column(examples, "feature_id").tolist(), predictions.tolist())),
        1e-7,
    )
