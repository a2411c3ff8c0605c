"""Approximate aggregations using mergeable sketches.

Tasks shuffle one small sketch per key instead of the input rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from aislecast.functions.dates import period_key, store_local_date, store_epoch_micros
from aislecast.operators.items import filter_sold_items

# Distinct counts are exact up to 2^13 values, with about 1% error above that.
_DISTINCT_PRECISION = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_items(reads: DataFrame) -> DataFrame:
    """Count reads and estimate distinct items per zone and ``period`` (day, month and ``all``).

    Theta sketches depend only on the set of serials, so duplicates and row order do not affect
    the estimates. Monthly and overall estimates are unions of the daily sketches.
    """
    # Hash the serial first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("serial"), _DISTINCT_PRECISION)
    daily_sketches = reads.groupBy("zone", store_local_date("ts").alias("day")).agg(
        count("*").alias("n_reads"), sketch.alias("sketch")
    )
    month = period_key(year("day"), F.month("day"))
    periods = array(col("day").cast("string"), month, lit("all"))
    merged_sketch = theta_union_agg("sketch", _DISTINCT_PRECISION)
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("zone", "period")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            theta_sketch_estimate(merged_sketch).alias("approx_items"),
        )
    )


def estimate_quantiles(
    df: DataFrame, key: str, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of ``column``, returning one row per key and ``quantile`` with ``n_rows``."""
    estimates = df.groupBy(key).agg(
        count(column).alias("n_rows"),
        percentile_approx(column, list(probabilities), _QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    return estimates.select(
        key, "n_rows", posexplode("values").alias("level", column)
    ).select(
        key, lit(list(probabilities))[col("level")].alias("quantile"), "n_rows", column
    )


def estimate_time_to_sale_quantiles(
    items: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of the seconds from first read to sale, per product group."""
    seconds_to_sale = (
        store_epoch_micros("last_ts") - store_epoch_micros("first_ts")
    ) / 1_000_000
    sales = filter_sold_items(items).withColumn("seconds_to_sale", seconds_to_sale)
    estimates = estimate_quantiles(
        sales, "item_group", "seconds_to_sale", probabilities
    )
    return estimates.withColumnRenamed("n_rows", "n_items")


def find_frequent_tags(reads: DataFrame, support: float = 0.02) -> DataFrame:
    """Find all tags whose share of a zone's reads is at least ``support``.

    Tags below half of ``support`` are never returned. The frequent-items sketch is sized for an
    error under a tenth of ``support``, and the threshold is midway between the two bounds.
    """
    # Upper bound on the number of tags that can each reach half of the support.
    max_tags = math.ceil(2 / support)
    top_k = call_function(
        "approx_top_k", col("serial"), lit(max_tags), lit(30 * max_tags)
    )
    zone_stats = reads.groupBy("zone").agg(
        count("*").alias("zone_reads"), top_k.alias("top")
    )
    tags = zone_stats.select(
        "zone", "zone_reads", inline("top").alias("serial", "approx_reads")
    )
    return tags.filter(
        col("approx_reads") >= 0.75 * support * col("zone_reads")
    ).select("zone", "serial", "zone_reads", "approx_reads")
