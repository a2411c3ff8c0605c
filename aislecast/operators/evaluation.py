"""Error reports on scored rows: calendar features, ``zone``, ``actual`` and ``predicted``.

Error metrics are null for rows whose actual or predicted value is null, NaN or infinite. These
rows are included in total row counts but excluded from every mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    try_divide,
    when,
)

from aislecast.functions import losses
from aislecast.functions.dates import calendar_date, month_day_key, period_key
from aislecast.functions.numeric import finite_or_null, is_finite
from aislecast.operators.ordering import SlicedWindow, top_n_per_key
from aislecast.sources.tables import single_row_df

ERROR_METRICS = {
    "residual": losses.residual,
    "squared_error": losses.squared_error,
    "absolute_error": losses.absolute_error,
    "squared_log_error": losses.squared_log_error,
    "error_vs_actual": losses.error_vs_actual,
    "error_vs_predicted": losses.error_vs_predicted,
}

# Sentinel that selects all zones. None cannot be used because it selects the null zone.
ALL_ZONES = object()


def with_errors(scored: DataFrame) -> DataFrame:
    """Add a column for each of ``ERROR_METRICS``."""
    is_valid = _is_scored()
    actual = col("actual")
    predicted = col("predicted")
    return scored.withColumns(
        {
            name: when(is_valid, metric(actual, predicted))
            for name, metric in ERROR_METRICS.items()
        }
    )


def compute_valid_errors(scored: DataFrame) -> DataFrame:
    """Filter to rows with finite actual and predicted values and add ``ERROR_METRICS``."""
    actual = col("actual")
    predicted = col("predicted")
    return scored.filter(_is_scored()).withColumns(
        {name: metric(actual, predicted) for name, metric in ERROR_METRICS.items()}
    )


def summarize_monthly_errors(scored: DataFrame) -> DataFrame:
    """Compute MSE, MAE and MSLE per month and overall (period ``all``)."""
    aggregates = {
        "n_rows": count("*"),
        "n_scored": count("residual"),
        "squared": F.sum("squared_error"),
        "absolute": F.sum("absolute_error"),
        "n_log": count("squared_log_error"),
        "squared_log": F.sum("squared_log_error"),
    }
    by_month = with_errors(scored).groupBy("year", "month")
    monthly = by_month.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    periods = monthly.withColumn("period", explode(array(period_key(), lit("all"))))
    # Emit the overall row even when the input is empty.
    overall = single_row_df(scored.sparkSession).select(lit("all").alias("period"))
    periods = periods.unionByName(overall, allowMissingColumns=True)
    return (
        periods.fillna(0, ["n_rows", "n_scored", "n_log"])
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_scored").alias("n_scored"),
            try_divide(F.sum("squared"), F.sum("n_scored")).alias("mse"),
            try_divide(F.sum("absolute"), F.sum("n_scored")).alias("mae"),
            F.sum("n_log").alias("n_log"),
            try_divide(F.sum("squared_log"), F.sum("n_log")).alias("msle"),
        )
    )


def summarize_relative_errors(
    scored: DataFrame, outlier_threshold: float = 2.0
) -> DataFrame:
    """Return one row with both mean relative errors and a trimmed mean.

    The trimmed mean covers the ``error_vs_actual`` values below ``outlier_threshold``.
    """
    error = col("error_vs_actual")
    trimmed = when(error < outlier_threshold, error)
    return compute_valid_errors(scored).agg(
        count("*").alias("n_scored"),
        count(error).alias("n_vs_actual"),
        count_if(error != 0).alias("n_nonzero"),
        avg(error).alias("error_vs_actual"),
        count(trimmed).alias("n_trimmed"),
        avg(trimmed).alias("trimmed_error"),
        count("error_vs_predicted").alias("n_vs_predicted"),
        avg("error_vs_predicted").alias("error_vs_predicted"),
    )


def compute_daily_errors(scored: DataFrame) -> DataFrame:
    """Compute the mean ``error_vs_predicted`` per day of the year, as a rounded percentage."""
    return _mean_relative_error(scored, "month", "day_of_month").select(
        month_day_key().alias("day_key"),
        "n_rows",
        "n_defined",
        F.round(100 * col("mean_error")).alias("error_percent"),
    )


def compute_zone_errors(scored: DataFrame) -> DataFrame:
    """Compute the mean ``error_vs_predicted`` per zone, as a fraction."""
    return _mean_relative_error(scored, "zone")


def compute_errors_by_scope(scored: DataFrame) -> DataFrame:
    """Compute both mean relative errors overall, per zone and per day of the year, in one pass."""
    by_zone = grouping("zone") == 0
    by_day = grouping("month") == 0
    keys = ["zone", "month", "day_of_month"]
    return (
        with_errors(scored)
        .groupingSets([[], keys[:1], keys[1:]], *keys)
        .agg(
            when(by_zone, "zone").when(by_day, "day").otherwise("all").alias("scope"),
            when(by_day, month_day_key()).otherwise(col("zone")).alias("name"),
            count("*").alias("n_rows"),
            avg("error_vs_actual").alias("error_vs_actual"),
            avg("error_vs_predicted").alias("error_vs_predicted"),
        )
        .drop(*keys)
    )


def compute_rate_errors_by_zone(scored: DataFrame) -> DataFrame:
    """Compute total and scored cell counts, mean actual and predicted rates, and MAE per zone."""
    return (
        with_errors(scored)
        .groupBy("zone")
        .agg(
            count("*").alias("n_cells"),
            count("residual").alias("n_scored"),
            avg(when(_is_scored(), col("actual"))).alias("mean_rate"),
            avg(when(_is_scored(), col("predicted"))).alias("mean_prediction"),
            avg("absolute_error").alias("mae"),
        )
    )


def build_prediction_series(
    scored: DataFrame, zone: str | None | object = ALL_ZONES
) -> DataFrame:
    """Number each zone's rows from 1 by date and id, optionally filtering to one zone."""
    if zone is not ALL_ZONES:
        scored = scored.filter(col("zone").eqNullSafe(zone))
    id_col = _id_column(scored)
    values = [finite_or_null(name).alias(name) for name in ("actual", "predicted")]
    points = scored.select("zone", id_col, calendar_date().alias("day"), *values)
    numbered = SlicedWindow(points, "zone", ["day", id_col]).with_row_number("row_no")
    return numbered.select("zone", "row_no", id_col, "day", "actual", "predicted")


def get_largest_errors(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` largest absolute errors per zone, breaking ties by lowest id."""
    id_col = _id_column(scored)
    columns = [id_col, "day", "actual", "predicted", "absolute_error"]
    errors = (
        compute_valid_errors(scored)
        .withColumn("day", calendar_date())
        .select("zone", *columns)
    )
    top_errors = top_n_per_key(errors, ["zone"], [desc("absolute_error"), id_col], n)
    return top_errors.select("zone", "place", *columns)


def _id_column(scored: DataFrame) -> str:
    """Return ``prediction_id`` for logged predictions, or ``feature_id`` for those of a new fit."""
    return "prediction_id" if "prediction_id" in scored.columns else "feature_id"


def _is_scored() -> Column:
    return is_finite("actual") & is_finite("predicted")


def _mean_relative_error(scored: DataFrame, *keys: str) -> DataFrame:
    return (
        with_errors(scored)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count("error_vs_predicted").alias("n_defined"),
            avg("error_vs_predicted").alias("mean_error"),
        )
    )
