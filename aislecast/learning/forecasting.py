"""Generate a prediction per day, zone and product group for normalized requests.

A request covers one or more series, each a (group, zone) pair. Series are numbered by group and
then zone, so the series number identifies both and output row numbers can be computed without a
sort. Series are repartitioned in small blocks before being exploded into days, so even a single
request for all series is distributed across all executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from aislecast.learning.models import LinearModel, add_weights
from aislecast.learning.vocabulary import (
    FEATURE_KEY,
    FeatureLookup,
    measure_fields,
    assign_feature_indices,
    find_unseen_features,
)
from aislecast.operators.conversion import SERIES_KEYS
from aislecast.operators.joins import lookup
from aislecast.operators.requests import ALL_VALUES, OK, with_requested_days
from aislecast.schemas import CALENDAR_FIELDS, CONVERSION_FIELDS
from aislecast.session import get_shuffle_partitions

FORECAST_ORDER = ("request_id", "row_no")
UNSEEN_VALUE = "unseen_value"

_SERIES_PER_BLOCK = 32


def forecast(
    requests: DataFrame, model: LinearModel, unseen_weight: float | None = None
) -> DataFrame:
    """Return one row per group, zone and day of each request, numbered in that order from 1.

    ``all`` expands to every value in the model's vocabulary, including null. Unseen values yield
    a null prediction unless ``unseen_weight`` is given. Invalid requests produce no rows.
    """
    series = _expand_request_series(requests.filter(col("verdict") == OK), model)
    series = series.withColumn("prediction", lit(model.intercept).cast("double"))
    weights = FeatureLookup(model.weights, "weight")
    daily_rows = with_requested_days(
        add_weights(series, weights, SERIES_KEYS, unseen_weight)
    )
    row_no = col("series_no") * col("n_days") + datediff("day", "start_day") + 1
    daily_rows = daily_rows.select(
        "request_id", row_no.alias("row_no"), *CONVERSION_FIELDS, "prediction"
    )
    return add_weights(daily_rows, weights, CALENDAR_FIELDS, unseen_weight)


def find_request_problems(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``verdict`` of each invalid request and the unseen values in each valid one."""
    is_valid = col("verdict") == OK
    unseen_keys = find_unseen_features(
        requests.filter(is_valid), model.weights, SERIES_KEYS, ["request_id"]
    )
    daily_rows = with_requested_days(requests.filter(is_valid))
    unseen_calendar = find_unseen_features(
        daily_rows, model.weights, CALENDAR_FIELDS, ["request_id"]
    )
    unseen = unseen_keys.filter(col("value") != ALL_VALUES).union(
        unseen_calendar.distinct()
    )
    invalid_requests = requests.filter(~is_valid).select(
        "request_id", col("verdict").alias("problem")
    )
    return unseen.select(
        "request_id", lit(UNSEEN_VALUE).alias("problem"), *FEATURE_KEY
    ).unionByName(invalid_requests, allowMissingColumns=True)


def summarize_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each request's ``verdict``, total and unscored row counts, and prediction statistics."""
    stats = forecasts.groupBy("request_id").agg(
        count("*").alias("n_rows"),
        count_if(col("prediction").isNull()).alias("n_unscored"),
        F.min("prediction").alias("min_prediction"),
        avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
    )
    summary = requests.select("request_id", "verdict").join(stats, "request_id", "left")
    return summary.fillna(0, ["n_rows", "n_unscored"])


def _expand_request_series(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per request and series, with zero-based ``series_no`` and ``all`` expanded."""
    series_features = model.weights.rows.filter(col("field").isin(*SERIES_KEYS)).select(
        *FEATURE_KEY
    )
    vocabulary = measure_fields(series_features, SERIES_KEYS)
    ranked = assign_feature_indices(vocabulary, SERIES_KEYS, "field", "rank")

    def count_requested_values(field: str) -> Column:
        return (
            when(col(field) == ALL_VALUES, vocabulary.statistics[field])
            .otherwise(1)
            .cast("long")
        )

    block_start = col("block")
    max_series_no = col("n_series") - 1
    series = (
        requests.withColumn("n_zones", count_requested_values("zone"))
        .withColumn("n_series", col("n_zones") * count_requested_values("item_group"))
        .filter(max_series_no >= 0)
        .withColumn(
            "block", explode(sequence(lit(0), max_series_no, lit(_SERIES_PER_BLOCK)))
        )
        .repartition(
            get_shuffle_partitions(requests.sparkSession), "request_id", "block"
        )
        .withColumn(
            "series_no",
            explode(
                sequence(
                    block_start,
                    least(block_start + _SERIES_PER_BLOCK - 1, max_series_no),
                )
            ),
        )
    )
    for field, rank_expr in (
        ("item_group", "series_no div n_zones"),
        ("zone", "series_no % n_zones"),
    ):
        values = vocabulary.narrowed_to(
            ranked.filter(col("field") == field).select("rank", "value")
        )
        joined = lookup(
            series.withColumn("rank", expr(rank_expr).cast("int")), values, ["rank"]
        )
        resolved_value = when(col(field) == ALL_VALUES, col("value")).otherwise(
            col(field)
        )
        series = joined.withColumn(field, resolved_value).drop("value")
    return series.select(
        "request_id", "series_no", "start_day", "end_day", "n_days", *SERIES_KEYS
    )
