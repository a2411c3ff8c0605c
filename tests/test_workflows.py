"""End-to-end tests for model diagnostics, custom-column training, promotion and stock forecasts."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from aislecast.errors import BadInputError
from aislecast.jobs import conversion_training, zone_training
from aislecast.jobs.forecasting import forecast_stock_sales
from aislecast.jobs.promotion import promote_conversion_model
from aislecast.jobs.table_training import train_table_model
from aislecast.learning.models import load_model
from aislecast.learning.solvers import DEPLOYED_DESCENT
from aislecast.operators.evaluation import get_largest_errors
from aislecast.plans import training
from aislecast.plans.inputs import CHAIN_CLEANING_RULES
from aislecast.schemas import CONVERSION_FIELDS
from aislecast.sources.tables import table_path
from tests import brute_force as brute
from tests.building import make_calendar_features, make_df, read, write_tables
from tests.comparing import assert_rows_equal
from tests.test_zone_models import with_predicted_sales


def make_model_tables(weights: dict, intercept: float = 0.0) -> dict:
    model_row = dict(model="conversion", label_scale="plain", intercept=intercept)
    weight_rows = [
        ("conversion", *feature, index, weights[feature])
        for index, feature in enumerate(weights)
    ]
    return {
        "saved_models": [model_row | dict(label_mean=0.0, label_std=1.0)],
        "saved_weights": weight_rows,
    }


def test_fit_diagnostic_charts_match_brute_force(spark, awkward, awkward_dir):
    rows = with_predicted_sales(awkward["zone_history"])
    residuals = [row["label"] - row["predicted"] for row in rows]
    values = [row[name] for row in rows for name in ("label", "predicted")]

    def get_bin_index(value: float, all_values: list[float]) -> int:
        return min(
            int(10 * (value - min(all_values)) / (max(all_values) - min(all_values))), 9
        )

    pairs_by_point = defaultdict(list)
    zone_positions = defaultdict(int)
    for row in sorted(
        rows, key=lambda r: (*brute.month_of(r), r["day_of_month"], r["feature_id"])
    ):
        pair = actual, predicted = row["label"], row["predicted"]
        zone_positions[row["zone"]] += 1
        pairs_by_point[
            "residuals", None, get_bin_index(actual - predicted, residuals), None
        ].append(pair)
        pairs_by_point[
            "scatter",
            None,
            get_bin_index(actual, values),
            get_bin_index(predicted, values),
        ].append(pair)
        pairs_by_point["series", row["zone"], zone_positions[row["zone"]], None].append(
            pair
        )
    expected = [
        (*point, len(pairs), *map(fmean, zip(*pairs)))
        for point, pairs in pairs_by_point.items()
    ]
    assert_rows_equal(training.zone_fit_diagnostics_job(spark, awkward_dir), expected)


def test_diagnostics_filter_series_by_zone_and_report_bin_edges(
    spark, awkward_dir, tmp_path
):
    history_path = table_path(awkward_dir, "zone_history")
    diagnostics = zone_training.diagnose_zone_model(
        spark, history_path, str(tmp_path), zone="TV", rules=CHAIN_CLEANING_RULES
    )
    assert_rows_equal(
        diagnostics.charts.filter("chart = 'series'").select("zone").distinct(),
        [("TV",)],
    )
    edges_df = diagnostics.bin_edges.filter("chart = 'residuals'")
    expected_df = diagnostics.predictions.selectExpr(
        "10L", "min(actual - predicted)", "max(actual - predicted)"
    )
    assert_rows_equal(
        edges_df.selectExpr("count(*)", "min(lower_edge)", "max(upper_edge)"),
        expected_df,
    )
    assert (
        get_largest_errors(diagnostics.predictions).filter("zone = 'TV'").count() == 5
    )


def test_training_on_selected_columns(spark, awkward, awkward_dir):
    rows = brute.filter_finite_rows(
        [{**row, "label": row["actual"]} for row in awkward["prediction_log"]]
    )
    expected = brute.fit_gradient_descent(
        rows, ("store_id", "zone", "month", "day_of_week"), DEPLOYED_DESCENT
    ).table()
    assert_rows_equal(training.train_chosen_columns_job(spark, awkward_dir), expected)


def test_table_model_defaults_label_to_last_column_and_scores_input(spark, tmp_path):
    fields = ("model", "shelf no.", "year", "month", "label")
    rows = [
        ("a", 1, "x", 1, True, 3),
        (None, 2, None, None, False, 5),
        ("a", 2, "y", 2, True, 4),
    ]
    df = make_df(spark, rows, "a string, b int, c string, d int, e boolean, f int")
    df = df.toDF(*fields, "revenue")
    model = train_table_model(spark, df, f"{tmp_path}/model")
    assert (model.fields, model.label) == (fields, "revenue")

    examples = [dict(zip(df.columns, row)) for row in rows]
    predicted = (
        brute.fit_gradient_descent(examples, fields, DEPLOYED_DESCENT, "revenue")
        .predict(examples)
        .tolist()
    )
    assert_rows_equal(
        model.score(df).select("actual", "predicted"), list(zip((3, 5, 4), predicted))
    )
    for invalid_kwargs in (
        dict(label="model"),
        dict(label="absent"),
        dict(fields=["absent"]),
    ):
        with pytest.raises(BadInputError):
            train_table_model(spark, df, f"{tmp_path}/other", **invalid_kwargs)


def test_rejects_features_missing_required_column(spark, awkward_dir, tmp_path):
    zone_history_path, reads_path = (
        table_path(awkward_dir, name) for name in ("zone_history", "tag_reads")
    )
    with pytest.raises(BadInputError, match="item_group"):
        conversion_training.train_conversion_model(
            spark, zone_history_path, f"{tmp_path}/model"
        )
    with pytest.raises(BadInputError, match="label"):
        zone_training.train_zone_model(spark, reads_path, str(tmp_path))


@pytest.mark.parametrize("winner", ["saved", "candidate"])
def test_promotion_publishes_model_with_lower_rmse(spark, awkward, tmp_path, winner):
    rows = brute.filter_finite_rows(awkward["conversion_history"])
    latest_month = max(map(brute.month_of, rows))
    test_rows = [row for row in rows if brute.month_of(row) == latest_month]
    candidate_fit = brute.fit_gradient_descent(
        [row for row in rows if row not in test_rows],
        CONVERSION_FIELDS,
        DEPLOYED_DESCENT,
    )
    saved_fit = brute.fit_least_squares(
        test_rows if winner == "saved" else test_rows[:1], CONVERSION_FIELDS
    )
    tables = make_model_tables(saved_fit.weights)
    data_dir = write_tables(tmp_path / "data", conversion_history=rows, **tables)

    rows_by_scope = {
        ("zone", row["zone"]): [r for r in test_rows if r["zone"] == row["zone"]]
        for row in test_rows
    }
    expected = []
    for scope, scope_rows in {**rows_by_scope, ("all", None): test_rows}.items():
        labels = brute.column(scope_rows, "label")
        old_rmse, new_rmse = (
            brute.rmse(fit.predict(scope_rows) - labels)
            for fit in (saved_fit, candidate_fit)
        )
        expected.append(
            (
                *scope,
                len(scope_rows),
                old_rmse,
                new_rmse,
                "candidate" if new_rmse < old_rmse - 1e-6 else "saved",
            )
        )
    history_path = table_path(data_dir, "conversion_history")
    assert_rows_equal(
        promote_conversion_model(spark, history_path, data_dir, f"{tmp_path}/out"),
        expected,
    )

    published_df = load_model(
        spark, f"{tmp_path}/out/model", "conversion"
    ).weight_table()
    weights = {"saved": saved_fit, "candidate": candidate_fit}[winner].weights
    assert_rows_equal(
        published_df.drop("iterations"),
        [(*feature, w) for feature, w in weights.items()],
    )


def test_promotion_keeps_saved_model_without_training_rows(spark, awkward, tmp_path):
    single_month_rows = brute.filter_finite_rows(awkward["conversion_history"])[:1]
    tables = make_model_tables({("zone", "TV"): 0.25})
    data_dir = write_tables(
        tmp_path / "data", conversion_history=single_month_rows, **tables
    )
    history_path = table_path(data_dir, "conversion_history")
    assert promote_conversion_model(
        spark, history_path, data_dir, f"{tmp_path}/out"
    ).isEmpty()
    published_model = load_model(spark, f"{tmp_path}/out/model", "conversion")
    assert_rows_equal(published_model.weight_table(), [("zone", "TV", 0.25, None)])


def test_forecast_depletes_stock_until_a_rate_is_missing(spark, tmp_path):
    days = [date(2016, 1, day) for day in (16, 17, 19)]
    weights = {
        (field, str(value)): 0.0
        for day in days
        for field, value in make_calendar_features(day).items()
    }
    weights |= {("zone", "TV"): 0.0, ("zone", None): 2.0, ("item_group", "G1"): 0.0}
    reads = [
        read(1, "silent", "2016-01-01 23:00"),
        read(2, "A", "2016-01-02 00:00"),
        read(3, "B", "2016-01-14 00:00"),
        read(4, "C", "2016-01-14 00:00", None, None),
        read(5, "sold", "2016-01-15 09:00", "Sold"),
    ]
    data_dir = write_tables(
        tmp_path / "data", tag_reads=reads, **make_model_tables(weights, 0.5)
    )
    reads_path = table_path(data_dir, "tag_reads")
    forecast_df = forecast_stock_sales(
        spark, reads_path, data_dir, f"{tmp_path}/out", days_ahead=4
    )
    assert_rows_equal(
        forecast_df.selectExpr("zone", "day(day)", "* EXCEPT (day, zone, item_group)"),
        [
            ("TV", 16, 2, 0.5, 1.0, 1.0),
            ("TV", 17, 2, 0.5, 0.5, 0.5),
            ("TV", 18, 2, None, None, None),
            ("TV", 19, 2, 0.5, None, None),
            (None, 16, 1, 1.0, 1.0, 0.0),
            (None, 17, 1, 1.0, 0.0, 0.0),
            (None, 18, 1, None, None, None),
            (None, 19, 1, 1.0, None, None),
        ],
    )
