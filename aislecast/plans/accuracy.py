"""Accuracy metrics for the predictions in ``prediction_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast.operators import evaluation
from aislecast.operators.histograms import compute_histogram, compute_scatter_grid
from aislecast.plans.features import histogram_sql
from aislecast.sources.tables import read_table

WITH_ERRORS = """
    WITH pairs AS (
        SELECT *, make_date(year, month, day_of_month) AS day,
               if(isfinite(actual) AND isfinite(predicted), actual, NULL) AS a,
               if(isfinite(actual) AND isfinite(predicted), predicted, NULL) AS p
        FROM prediction_log
    ),
    errors AS (
        SELECT *, a - p AS residual, (p - a) * (p - a) AS squared_error,
               abs(p - a) AS absolute_error,
               CASE WHEN a > -1 AND p > -1 THEN pow(ln(1 + p) - ln(1 + a), 2) END
                   AS squared_log_error,
               abs(1 - p / nullif(a, 0)) AS error_vs_actual,
               abs(1 - a / nullif(p, 0)) AS error_vs_predicted
        FROM pairs
    ),
    scored AS (FROM errors WHERE a IS NOT NULL)
"""


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction's residual and squared, absolute, logarithmic and relative errors."""
    errors = evaluation.with_errors(_read_prediction_log(spark, data_dir))
    return errors.select("prediction_id", *evaluation.ERROR_METRICS)


PREDICTION_ERRORS_SQL = f"""{WITH_ERRORS}
    SELECT prediction_id, residual, squared_error, absolute_error, squared_log_error,
           error_vs_actual, error_vs_predicted
    FROM errors
"""


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE and MSLE per month and overall."""
    return evaluation.summarize_monthly_errors(_read_prediction_log(spark, data_dir))


ERROR_SUMMARY_SQL = f"""{WITH_ERRORS}
    SELECT coalesce(strftime(month_start, '%Y-%m'), 'all') AS period, count(*) AS n_rows,
           count(a) AS n_scored, avg(squared_error) AS mse, avg(absolute_error) AS mae,
           count(squared_log_error) AS n_log, avg(squared_log_error) AS msle
    FROM (SELECT *, date_trunc('month', day) AS month_start FROM errors)
    GROUP BY ROLLUP (month_start)
"""


def relative_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean error relative to actuals and to predictions, plus a mean excluding outliers."""
    return evaluation.summarize_relative_errors(_read_prediction_log(spark, data_dir))


RELATIVE_ERROR_SUMMARY_SQL = f"""{WITH_ERRORS}
    SELECT count(*) AS n_scored, count(e) AS n_vs_actual, count(*) FILTER (e <> 0) AS n_nonzero,
           avg(e) AS error_vs_actual, count(*) FILTER (e < 2) AS n_trimmed,
           avg(e) FILTER (e < 2) AS trimmed_error, count(error_vs_predicted) AS n_vs_predicted,
           avg(error_vs_predicted) AS error_vs_predicted
    FROM (SELECT error_vs_actual AS e, error_vs_predicted FROM scored)
"""


def error_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean relative error per day of the year, rounded to a whole percent."""
    return evaluation.compute_daily_errors(_read_prediction_log(spark, data_dir))


ERROR_BY_DAY_SQL = f"""{WITH_ERRORS}
    SELECT month || ' - ' || day_of_month AS day_key, count(*) AS n_rows,
           count(error_vs_predicted) AS n_defined,
           round(100 * avg(error_vs_predicted)) AS error_percent
    FROM errors GROUP BY month, day_of_month
"""


def error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean relative error per zone."""
    return evaluation.compute_zone_errors(_read_prediction_log(spark, data_dir))


ERROR_BY_ZONE_SQL = f"""{WITH_ERRORS}
    SELECT zone, count(*) AS n_rows, count(error_vs_predicted) AS n_defined,
           avg(error_vs_predicted) AS mean_error
    FROM errors GROUP BY zone
"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the residuals."""
    return compute_histogram(
        evaluation.compute_valid_errors(_read_prediction_log(spark, data_dir)),
        col("residual"),
    )


RESIDUAL_HISTOGRAM_SQL = (
    f"{WITH_ERRORS} FROM ({histogram_sql('SELECT residual AS v FROM scored')})"
)


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10x10 histogram of actual versus predicted values."""
    return compute_scatter_grid(
        evaluation.compute_valid_errors(_read_prediction_log(spark, data_dir)),
        "actual",
        "predicted",
    )


ACTUAL_VS_PREDICTED_GRID_SQL = f"""{WITH_ERRORS}
    SELECT if(lo = hi, 0, least(floor(10 * (a - lo) / (hi - lo)), 9))::INT AS actual_bin,
           if(lo = hi, 0, least(floor(10 * (p - lo) / (hi - lo)), 9))::INT AS predicted_bin,
           count(*) AS n_rows, avg(a) AS mean_actual, avg(p) AS mean_predicted
    FROM (
        SELECT a, p, min(least(a, p)) OVER () AS lo, max(greatest(a, p)) OVER () AS hi FROM scored
    )
    GROUP BY 1, 2
"""


def zone_prediction_series(
    spark: SparkSession, data_dir: str, zone: str | None | object = evaluation.ALL_ZONES
) -> DataFrame:
    """Build a time series of actual and predicted values for each zone, or for the given zone."""
    return evaluation.build_prediction_series(
        _read_prediction_log(spark, data_dir), zone
    )


ZONE_PREDICTION_SERIES_SQL = f"""{WITH_ERRORS}
    SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY day, prediction_id) AS row_no,
           prediction_id, day, if(isfinite(actual), actual, NULL) AS actual,
           if(isfinite(predicted), predicted, NULL) AS predicted
    FROM pairs
"""


def worst_predictions_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five predictions with the largest absolute error in each zone, for inspection."""
    return evaluation.get_largest_errors(_read_prediction_log(spark, data_dir))


WORST_PREDICTIONS_PER_ZONE_SQL = f"""{WITH_ERRORS}
    SELECT zone, (row_number() OVER (
               PARTITION BY zone ORDER BY absolute_error DESC, prediction_id))::INT AS place,
           prediction_id, day, actual, predicted, absolute_error
    FROM scored QUALIFY place <= 5
"""
