"""Boundary tests for thresholds and formats, with hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from aislecast.functions import dates, parsing
from aislecast.functions.label_scale import LabelScale
from aislecast.operators import evaluation
from aislecast.operators.cleaning import CleaningRules, ZoneCleaning
from aislecast.operators.histograms import compute_histogram
from aislecast.plans.accuracy import zone_prediction_series
from tests.building import make_df
from tests.comparing import assert_rows_equal, rows_of


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}").select(
        expression
    )
    return [result for (result,) in rows_of(df)]


def test_week_of_month_boundaries(spark):
    days = [date(2016, 2, day) for day in (7, 8, 28, 29)]
    assert evaluate_expression(
        spark, "date", days, dates.calendar_features("value")[2]
    ) == [1, 2, 4, 5]


def test_parses_log_dates_month_first_and_request_dates_day_first(spark):
    value = col("value")
    assert evaluate_expression(
        spark, "string", ["02/03/69"], parsing.parse_request_date(value)
    ) == [date(2069, 3, 2)]
    times = evaluate_expression(
        spark,
        "string",
        ["02/03/16 4:5", "3/13/16 2:30:01"],
        parsing.parse_log_timestamp(value),
    )
    assert times == [datetime(2016, 2, 3, 4, 5), datetime(2016, 3, 13, 2, 30, 1)]


def test_store_time_ignores_daylight_saving(spark):
    times = [datetime(2016, 3, 13, hour, 30) for hour in (1, 2, 3)]
    first, second, third = evaluate_expression(
        spark, "timestamp_ntz", times, dates.store_epoch_micros("value")
    )
    assert second - first == third - second == 3_600_000_000


@pytest.mark.parametrize("scale", [LabelScale("zscore", 3.0, 2.0), LabelScale("log10")])
def test_label_scaling_is_invertible(spark, scale):
    restored = evaluate_expression(
        spark, "double", [0.5, 40.0], scale.undo(scale.apply(col("value")))
    )
    assert restored == pytest.approx([0.5, 40.0])


def test_min_support_and_outlier_thresholds_are_exclusive(spark):
    labels = [("thin", -1.0), ("thin", 1.0), ("kept", -1.0), ("kept", 1.0)] * 10 + [
        ("kept", 0.0)
    ]
    features = make_df(spark, labels, "zone string, label double")
    cleaning = ZoneCleaning(features, CleaningRules(denied_zones=["absent"], max_z=0.0))
    assert_rows_equal(
        cleaning.kept_rows().select("zone", "label"), [("kept", -1.0)] * 10
    )


@pytest.mark.parametrize("label", [0.1, 0.7, 0.9])
def test_constant_labels_produce_empty_training_set(spark, label):
    # Each partition has three rows, and 0.9 / 3 * 3 is not 0.9 in floating point.
    constant_df = spark.range(0, 33, numPartitions=11).selectExpr(
        "'TV' AS zone", f"{label}D AS label"
    )
    cleaning = ZoneCleaning(constant_df)
    assert cleaning.scale.std == 0 and cleaning.kept_rows().isEmpty()


@pytest.mark.parametrize(
    "values, counts",
    [([0, 1, 5, 9, 10], [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]), ([4, 4, None], [2])],
)
def test_histogram_bin_edges(spark, values, counts):
    bins = compute_histogram(
        make_df(spark, [(value,) for value in values], "value int"), col("value")
    )
    assert_rows_equal(bins.select("bin", "n_rows"), list(enumerate(counts)))


def test_error_metrics(spark):
    rows = [
        (2016, 1, 2.0, 1.0),
        (2016, 1, 4.0, 5.0),
        (2016, 1, 1.0, 4.0),
        (2016, 1, 5.0, 5.0),
    ]
    scored = make_df(
        spark, rows, "year int, month int, actual double, predicted double"
    )
    expected = (4, 4, 2.75, 1.25, 4, 0.259308)
    assert_rows_equal(
        evaluation.summarize_monthly_errors(scored),
        [("2016-01", *expected), ("all", *expected)],
        1e-6,
    )
    assert_rows_equal(
        evaluation.summarize_relative_errors(scored),
        [(4, 4, 3, 0.9375, 3, 0.25, 4, 0.4875)],
    )


@pytest.mark.parametrize("zone", ["TV", None])
def test_single_zone_series_matches_filtered_full_series(spark, awkward_dir, zone):
    all_zones_df = zone_prediction_series(spark, awkward_dir)
    expected = [row for row in rows_of(all_zones_df) if row[0] == zone]
    assert expected
    assert_rows_equal(zone_prediction_series(spark, awkward_dir, zone), expected)
