"""Conversion rate: items sold divided by items present, per day, zone and product group.

An item is present from the date of its first read to the date of its last read. If its final
status is sold, the sale counts on that last date. A cell is one (day, zone, product group).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping_id,
    lit,
    trunc,
    unix_date,
    when,
)

from aislecast.functions.dates import calendar_features, store_local_date
from aislecast.operators.intervals import compute_daily_totals, aggregate_spans_to_runs
from aislecast.operators.items import filter_sold_items

SERIES_KEYS = ("zone", "item_group")
CELL_KEYS = ("day", *SERIES_KEYS)


def build_item_spans(items: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Build one date span per item. A ``weight`` of -1 retracts the item from the totals."""
    return items.select(
        *SERIES_KEYS,
        store_local_date("first_ts").alias("first_day"),
        store_local_date("last_ts").alias("last_day"),
        lit(weight).alias("n_present"),
        (col("sold") * weight).alias("n_sold"),
    )


def aggregate_daily_counts(spans: DataFrame) -> DataFrame:
    """Return ``n_present`` and ``n_sold`` for every cell with an item present."""
    return compute_daily_totals(spans, SERIES_KEYS, ["n_present"], ["n_sold"])


def count_daily_sales(items: DataFrame) -> DataFrame:
    """Return ``n_sold`` for every cell with a sale."""
    cells = filter_sold_items(items).groupBy(
        store_local_date("last_ts").alias("day"), *SERIES_KEYS
    )
    return cells.agg(count("*").alias("n_sold"))


def compute_rates_from_counts(daily_counts: DataFrame) -> DataFrame:
    """Return both counts and ``conversion_rate`` per cell, dropping cells without a sale."""
    rate = col("n_sold") / col("n_present")
    return daily_counts.filter(col("n_sold") > 0).select(
        *CELL_KEYS, "n_sold", "n_present", rate.alias("conversion_rate")
    )


def compute_conversion_rates(spans: DataFrame) -> DataFrame:
    """Compute the rate of every cell with a sale. Sales end runs, so no explode is needed."""
    runs = aggregate_spans_to_runs(spans, SERIES_KEYS, ["n_present"], ["n_sold"])
    return compute_rates_from_counts(runs.withColumnRenamed("last_day", "day"))


def build_conversion_features(items: DataFrame) -> DataFrame:
    """Build training rows of calendar features, zone and group, labelled with the conversion rate."""
    return compute_conversion_rates(build_item_spans(items)).select(
        *calendar_features("day"), *SERIES_KEYS, col("conversion_rate").alias("label")
    )


def compute_monthly_rollup(daily_counts: DataFrame) -> DataFrame:
    """Compute monthly conversion by zone and group, with subtotals.

    ``pooled_rate`` is sales divided by all item-days. ``mean_daily_rate`` matches the model's
    training label: it excludes days without a sale, so it is usually much higher.
    """
    # The grouping id has one bit set for each rolled-up column.
    level = lit(["zone_group", "zone", "group", "all"])[grouping_id().cast("int")]
    daily_rate = when(col("n_sold") > 0, col("n_sold") / col("n_present"))
    grouping_sets = [
        ["month_start", *keys] for keys in (SERIES_KEYS, ["zone"], ["item_group"], [])
    ]
    totals = (
        daily_counts.withColumn("month_start", trunc("day", "month"))
        .groupingSets(grouping_sets, "month_start", *SERIES_KEYS)
        .agg(
            level.alias("level"),
            F.sum("n_sold").alias("n_sold"),
            F.sum("n_present").alias("item_days"),
            avg(daily_rate).alias("mean_daily_rate"),
        )
    )
    pooled_rate = (col("n_sold") / col("item_days")).alias("pooled_rate")
    return totals.select(
        "month_start",
        "level",
        *SERIES_KEYS,
        "n_sold",
        "item_days",
        pooled_rate,
        "mean_daily_rate",
    )


def compute_rolling_conversion(daily_counts: DataFrame, days: int = 7) -> DataFrame:
    """Compute each cell's conversion over the trailing ``days`` calendar days, including its own."""
    window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    totals = daily_counts.select(
        *CELL_KEYS,
        F.sum("n_sold").over(window).alias("n_sold"),
        F.sum("n_present").over(window).alias("item_days"),
    )
    return totals.withColumn("rate", col("n_sold") / col("item_days"))
