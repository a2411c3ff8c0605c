"""Approximate reports that accept a small, bounded error to run in one pass with minimal shuffle."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import sketches
from aislecast.operators.evaluation import compute_valid_errors
from aislecast.plans.inputs import read_feed_items
from aislecast.sources.tables import read_table


def approx_items_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items seen in each zone per day, per month and overall."""
    return sketches.estimate_distinct_items(read_table(spark, data_dir, "tag_reads"))


def approx_time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from first read to sale for each product group."""
    items = read_feed_items(spark, data_dir, "item_group")
    return sketches.estimate_time_to_sale_quantiles(items, [0.1, 0.5, 0.9, 0.99])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's residual quantiles, as error bands around its forecasts."""
    errors = compute_valid_errors(read_table(spark, data_dir, "prediction_log"))
    return sketches.estimate_quantiles(
        errors, "zone", "residual", [0.05, 0.25, 0.5, 0.75, 0.95]
    )


def approx_chatty_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tags that skew a zone's read counts."""
    return sketches.find_frequent_tags(read_table(spark, data_dir, "tag_reads"))
