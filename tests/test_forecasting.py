"""Tests for the forecast job: single requests, error reporting, strict mode and text export."""

import pytest

from aislecast.errors import BadInputError
from aislecast.jobs.forecasting import run_forecast_requests
from aislecast.sources.tables import read_table
from aislecast.sources.text_export import read_text
from tests.comparing import assert_rows_equal


def test_both_request_formats_return_same_forecast(spark, awkward, awkward_dir):
    features = {
        "year": 2016,
        "month": 3,
        "week_of_month": 1,
        "day_of_month": 2,
        "day_of_week": 2,
    }
    features |= {"zone": "TV", "item_group": "G1"}
    prediction = 0.125 + sum(
        row["weight"]
        for row in awkward["saved_weights"]
        if row["model"] == "conversion" and row["value"] == str(features[row["field"]])
    )
    for request in (["2016,3,9,2,9,TV,G1"], ["02/03/16", "2/3/16", "TV", "G1"]):
        result = run_forecast_requests(spark, awkward_dir, request, strict=True)
        assert_rows_equal(result.forecast, [(1, 1, *features.values(), prediction)])


@pytest.mark.parametrize(
    "request_args, problem",
    [
        (["31/12/16", "01/01/17", "all", "G1"], ("unseen_value", "year", "2017")),
        (["2016,1,1,1,1,Nowhere,all"], ("unseen_value", "zone", "Nowhere")),
        (["02/01/16", "01/01/16", "TV", "G1"], ("reversed", None, None)),
        ([], ("malformed", None, None)),
    ],
)
def test_invalid_requests_are_reported_and_raise_in_strict_mode(
    spark, awkward_dir, tmp_path, request_args, problem
):
    with pytest.raises(BadInputError, match=problem[0]):
        run_forecast_requests(
            spark, awkward_dir, request_args, strict=True, output=str(tmp_path)
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/problems"), [(1, *problem)])
    assert not (tmp_path / "forecast").exists()


def test_unseen_values_use_configured_weight(spark, awkward_dir):
    def predict(**options) -> float | None:
        result = run_forecast_requests(
            spark, awkward_dir, ["2017,1,1,1,1,Nowhere,G1"], **options
        )
        return result.forecast.first().prediction

    assert predict() is None
    assert predict(unseen_weight=1.0) == predict(unseen_weight=0.0) + 2


def test_text_export_is_sorted(spark, awkward_dir, tmp_path):
    requests_df = read_table(spark, awkward_dir, "forecast_requests")
    text_dir = tmp_path / "text"
    forecast_df = run_forecast_requests(
        spark, awkward_dir, requests_df, text_output=str(text_dir)
    ).forecast
    lines = [
        line
        for file in sorted(text_dir.glob("*.csv"))
        for line in file.read_text().splitlines()
    ]
    sort_keys = [tuple(map(int, line.split(",")[:2])) for line in lines]
    assert sort_keys == sorted(sort_keys)
    assert_rows_equal(read_text(spark, str(text_dir), forecast_df.schema), forecast_df)
