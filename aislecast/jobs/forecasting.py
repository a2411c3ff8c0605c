"""Forecast requested conversion rates and sales of current stock with a saved conversion model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, sequence, when

from aislecast.errors import raise_if_not_empty
from aislecast.functions.dates import calendar_features
from aislecast.learning.forecasting import (
    FORECAST_ORDER,
    forecast,
    find_request_problems,
)
from aislecast.learning.models import CONVERSION_MODEL, load_model
from aislecast.operators.items import items_from_feed
from aislecast.operators.requests import parse_requests, build_single_request
from aislecast.operators.stock import compute_current_stock, project_stock_depletion
from aislecast.schemas import TAG_READS
from aislecast.sources.folders import Paths
from aislecast.sources.tables import read_input, write_parquet
from aislecast.sources.text_export import write_text


@dataclass(frozen=True)
class ForecastResult:
    """Forecast rows, plus the invalid requests and unseen values that caused missing predictions."""

    forecast: DataFrame
    problems: DataFrame


def run_forecast_requests(
    spark: SparkSession,
    model_folder: str,
    requests: DataFrame | Sequence[str],
    *,
    model_name: str | int = CONVERSION_MODEL,
    unseen_weight: float | None = None,
    strict: bool = False,
    output: str | None = None,
    text_output: str | None = None,
) -> ForecastResult:
    """Generate forecasts for a DataFrame of requests or the arguments of a single request.

    Optionally writes ``problems`` and ``forecast`` under ``output``, and the forecast as sorted
    text to ``text_output``. With ``strict``, any problem fails the job before forecasting.
    """
    model = load_model(spark, model_folder, model_name)
    if not isinstance(requests, DataFrame):
        requests = build_single_request(spark, requests)
    requests = parse_requests(requests).drop("args")

    def write_if_requested(df: DataFrame, table_name: str) -> DataFrame:
        return df if output is None else write_parquet(df, f"{output}/{table_name}")

    problems = write_if_requested(find_request_problems(requests, model), "problems")
    if strict:
        raise_if_not_empty(problems, "some requests cannot be answered in full")
    forecasts = write_if_requested(forecast(requests, model, unseen_weight), "forecast")
    if text_output is not None:
        write_text(forecasts, text_output, order_by=FORECAST_ORDER)
    return ForecastResult(forecasts, problems)


def forecast_stock_sales(
    spark: SparkSession,
    reads: Paths,
    model_folder: str,
    output: str,
    *,
    days_ahead: int = 7,
    silence_days: int = 14,
    model_name: str | int = CONVERSION_MODEL,
) -> DataFrame:
    """Forecast daily sales and remaining units of current stock for the next ``days_ahead`` days.

    The as-of date is the latest date in the feed. Predicted rates are clipped to [0, 1], and no
    restocking is assumed. Writes the result to ``output`` and returns it.
    """
    if days_ahead < 1:
        raise ValueError("days_ahead must be at least 1")
    model = load_model(spark, model_folder, model_name)
    stock = compute_current_stock(
        items_from_feed(read_input(spark, reads, TAG_READS)), silence_days
    )
    forecast_days = sequence(date_add("today", 1), date_add("today", days_ahead))
    daily_features = stock.withColumn("day", explode(forecast_days)).select(
        "*", *calendar_features("day")
    )
    prediction = col("prediction")
    rate = when(prediction < 0, 0.0).when(prediction > 1, 1.0).otherwise(prediction)
    return write_parquet(
        project_stock_depletion(model.predict(daily_features).withColumn("rate", rate)),
        output,
    )
