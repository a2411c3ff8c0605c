"""Batch scoring with the deployed models, which are loaded from the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from aislecast.jobs.forecasting import run_forecast_requests, forecast_stock_sales
from aislecast.learning.forecasting import find_request_problems
from aislecast.learning.models import (
    CONVERSION_MODEL,
    ZONE_MODEL,
    load_model,
    load_weights,
)
from aislecast.learning.vocabulary import FEATURE_KEY, find_unseen_features
from aislecast.operators.evaluation import compute_rate_errors_by_zone
from aislecast.operators.requests import parse_requests, with_requested_days
from aislecast.plans.features import WITH_FEATURE_VALUES, ZONE_COLUMNS
from aislecast.plans.feed import (
    CALENDAR_OF_DAY,
    CONVERSION_FEATURES_SQL,
    WITH_FEED,
    conversion_features,
)
from aislecast.schemas import CALENDAR_FIELDS, CONVERSION_FIELDS, ZONE_FIELDS
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import read_table, table_path

LOG_ZONE_MODEL = "zone_log10"


def _prediction_sql(model: str, fields: Sequence[str]) -> str:
    """Build the SQL expression for a saved model's prediction on the row aliased as ``r``."""
    weight_subqueries = [
        f"""(SELECT weight FROM saved_weights WHERE model = '{model}' AND field = '{field}'
             AND value IS NOT DISTINCT FROM r.{field}::VARCHAR)"""
        for field in fields
    ]
    return " + ".join(
        [
            f"(SELECT intercept FROM saved_models WHERE model = '{model}')",
            *weight_subqueries,
        ]
    )


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate forecast requests and normalize both formats to start, end, zone and group."""
    return parse_requests(read_table(spark, data_dir, "forecast_requests")).drop("args")


NORMALIZE_REQUESTS_SQL = r"""
    WITH split AS (SELECT *, string_split(args[1], ',') AS f FROM forecast_requests),
    forms AS (
        SELECT request_id, TRY(make_date(f[1]::INT, f[2]::INT, f[4]::INT)) AS start_day,
               start_day AS end_day, f[6] AS zone, f[7] AS item_group
        FROM split
        WHERE len(args) = 1 AND regexp_matches(args[1], '^\d{1,4},\d{1,4},[^,]*,\d{1,4},')
        UNION ALL
        SELECT request_id,
               try_strptime(args[1][:-3] || '20' || args[1][-2:], '%d/%m/%Y')::DATE,
               try_strptime(args[2][:-3] || '20' || args[2][-2:], '%d/%m/%Y')::DATE,
               args[3], args[4]
        FROM split
        WHERE regexp_full_match(args[1], '\d\d?/\d\d?/\d\d')
          AND regexp_full_match(args[2], '\d\d?/\d\d?/\d\d')
    ),
    complete AS (
        SELECT *, greatest(end_day - start_day + 1, 0)::INT AS n_days FROM forms
        WHERE year(start_day) > 0 AND COLUMNS(*) IS NOT NULL
    )
    SELECT request_id,
           CASE WHEN n_days > 0 THEN 'ok' WHEN n_days = 0 THEN 'reversed' ELSE 'malformed' END
               AS verdict, start_day, end_day, zone, item_group, n_days
    FROM forecast_requests LEFT JOIN complete USING (request_id)
"""

WITH_FORECAST = f"""
    WITH requests AS ({NORMALIZE_REQUESTS_SQL}),
    days AS (
        SELECT *, {CALENDAR_OF_DAY} FROM (
            SELECT request_id, start_day + unnest(range(n_days))::INT AS day, zone, item_group
            FROM requests
        )
    ),
    known AS (FROM saved_weights WHERE model = 'conversion'),
    zones AS (
        SELECT * REPLACE (unnest(if(zone = 'all',
            (SELECT list(value) FROM known WHERE field = 'zone'), [zone])) AS zone)
        FROM days
    ),
    grid AS (
        SELECT * REPLACE (unnest(if(item_group = 'all',
            (SELECT list(value) FROM known WHERE field = 'item_group'),
            [item_group])) AS item_group)
        FROM zones
    ),
    forecast AS (
        SELECT request_id, row_number() OVER (
                   PARTITION BY request_id ORDER BY item_group NULLS LAST, zone NULLS LAST, day
               ) AS row_no, {ZONE_COLUMNS}, item_group,
               {_prediction_sql(CONVERSION_MODEL, CONVERSION_FIELDS)} AS prediction
        FROM grid AS r
    )
"""


def request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid request into one row per day in its range, with calendar features."""
    days = with_requested_days(normalize_requests(spark, data_dir))
    return days.select("request_id", "day", *CALENDAR_FIELDS)


REQUEST_DAYS_SQL = f"{WITH_FORECAST} SELECT * EXCLUDE (zone, item_group) FROM days"


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a prediction per day, zone and product group for each request."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return run_forecast_requests(
        spark, data_dir, requests, output=create_scratch_folder(spark)
    ).forecast


FORECAST_JOB_SQL = f"{WITH_FORECAST} FROM forecast"


def forecast_request_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation failures and unseen values that cause missing or null predictions."""
    model = load_model(spark, data_dir, CONVERSION_MODEL)
    return find_request_problems(normalize_requests(spark, data_dir), model)


FORECAST_REQUEST_PROBLEMS_SQL = f"""{WITH_FORECAST},
    asked AS (
        SELECT request_id, unnest({list(CONVERSION_FIELDS)}) AS field,
               unnest([{', '.join(f'{field}::VARCHAR' for field in CONVERSION_FIELDS)}]) AS value
        FROM grid
    )
    SELECT DISTINCT request_id, 'unseen_value' AS problem, field, value
    FROM asked ANTI JOIN known
        ON asked.field = known.field AND asked.value IS NOT DISTINCT FROM known.value
    UNION ALL
    SELECT request_id, verdict, NULL, NULL FROM requests WHERE verdict <> 'ok'
"""


def unseen_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and stores per conversion feature value with no weight in the saved model."""
    features = read_table(spark, data_dir, "conversion_history")
    weights = load_weights(spark, data_dir, CONVERSION_MODEL)
    unseen_features = find_unseen_features(
        features, weights, CONVERSION_FIELDS, ["store_id"]
    )
    return unseen_features.groupBy(*FEATURE_KEY).agg(
        count("*").alias("n_rows"), count_distinct("store_id").alias("n_stores")
    )


UNSEEN_FEATURE_VALUES_SQL = f"""{WITH_FEATURE_VALUES}
    SELECT field, value, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores
    FROM feature_values AS f ANTI JOIN (FROM saved_weights WHERE model = 'conversion') AS w
        ON f.field = w.field AND f.value IS NOT DISTINCT FROM w.value
    GROUP BY ALL
"""


def zone_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all zone feature rows with the saved model and return actual and predicted sales."""
    features = read_table(spark, data_dir, "zone_history")
    predictions = load_model(spark, data_dir, ZONE_MODEL).score(features)
    predicted_z = col("prediction").alias("predicted_z")
    return predictions.select(
        "feature_id", *ZONE_FIELDS, "actual", predicted_z, "predicted"
    )


ZONE_PREDICTION_REPORT_SQL = f"""
    SELECT *, (SELECT predicted_z * label_std + label_mean FROM saved_models WHERE model = 'zone_z')
               AS predicted
    FROM (
        SELECT feature_id, {ZONE_COLUMNS}, label AS actual,
               {_prediction_sql(ZONE_MODEL, ZONE_FIELDS)} AS predicted_z
        FROM zone_history AS r
    )
"""


def decoded_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score encoded vectors, inverting the log10 transform to recover sales."""
    points = read_table(spark, data_dir, "encoded_points")
    return load_model(spark, data_dir, LOG_ZONE_MODEL).score_encoded(points)


_DECODED_FIELDS = ", ".join(
    f"(last(value ORDER BY position) FILTER (field = '{field}'))"
    f"::{'INT' if field in CALENDAR_FIELDS else 'VARCHAR'} AS {field}"
    for field in ZONE_FIELDS
)

DECODED_PREDICTION_REPORT_SQL = f"""
    WITH ones AS (
        FROM (SELECT DISTINCT point_id, unnest(positions) AS position FROM encoded_points)
        JOIN (FROM saved_weights WHERE model = 'zone_log10') USING (position)
    )
    SELECT point_id, {_DECODED_FIELDS}, if(isfinite(label), pow(10, label), NULL) AS actual,
           pow(10, (SELECT intercept FROM saved_models WHERE model = 'zone_log10')
                   + coalesce(sum(weight), 0)) AS predicted
    FROM encoded_points LEFT JOIN ones USING (point_id) GROUP BY point_id, label
"""


def forecast_vs_observed_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved conversion model against the rates observed in the feed, per zone."""
    model = load_model(spark, data_dir, CONVERSION_MODEL)
    return compute_rate_errors_by_zone(
        model.score(conversion_features(spark, data_dir))
    )


FORECAST_VS_OBSERVED_CONVERSION_SQL = f"""
    SELECT zone, count(*) AS n_cells, count(p) AS n_scored,
           avg(label) FILTER (p IS NOT NULL) AS mean_rate, avg(p) AS mean_prediction,
           avg(abs(p - label)) AS mae
    FROM (
        SELECT zone, label, {_prediction_sql(CONVERSION_MODEL, CONVERSION_FIELDS)} AS p
        FROM ({CONVERSION_FEATURES_SQL}) AS r
    )
    GROUP BY zone
"""


def stock_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days of sales and remaining stock using the saved conversion model."""
    reads_path = table_path(data_dir, "tag_reads")
    output_path = f"{create_scratch_folder(spark)}/forecast"
    return forecast_stock_sales(spark, reads_path, data_dir, output_path)


STOCK_SALES_FORECAST_JOB_SQL = f"""{WITH_FEED},
    stock AS (
        SELECT today, zone, item_group, count(*) AS n_stock
        FROM items, (SELECT max(ts)::DATE AS today FROM tag_reads)
        WHERE sold = 0 AND today - last_ts::DATE < 14 GROUP BY ALL
    ),
    predicted AS (
        SELECT day, zone, item_group, n_stock,
               {_prediction_sql(CONVERSION_MODEL, CONVERSION_FIELDS)} AS p
        FROM (
            SELECT *, {CALENDAR_OF_DAY}
            FROM (SELECT *, today + unnest(range(1, 8))::INT AS day FROM stock)
        ) AS r
    ),
    rated AS (
        SELECT * EXCLUDE (p), CASE WHEN p < 0 THEN 0 WHEN p > 1 THEN 1 ELSE p END AS rate
        FROM predicted
    ),
    opened AS (
        SELECT *, CASE WHEN count(*) OVER earlier = count(rate) OVER earlier
                  THEN n_stock * coalesce(product(1 - rate) OVER earlier, 1) END AS opening
        FROM rated
        WINDOW earlier AS (
            PARTITION BY zone, item_group ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT * EXCLUDE (opening), opening * rate AS expected_sold,
           opening * (1 - rate) AS expected_left
    FROM opened
"""
