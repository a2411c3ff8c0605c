"""Item, stock and conversion plans over the typed tag reader feed, ``tag_reads``."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import conversion, items, stock
from aislecast.plans.inputs import read_feed_items
from aislecast.sources.tables import read_table

CALENDAR_OF_DAY = """
    year(day)::INT AS year, month(day)::INT AS month,
    ((day(day) - 1) // 7 + 1)::INT AS week_of_month, day(day)::INT AS day_of_month,
    (isodow(day) - 1)::INT AS day_of_week
"""

ITEMS_OF_READS = """
    items AS (
        SELECT serial, min(ts) AS first_ts, max(ts) AS last_ts,
               first(zone ORDER BY ts, read_id) AS zone,
               last(item_group ORDER BY ts, read_id) AS item_group,
               last(brand ORDER BY ts, read_id) AS brand,
               last(department ORDER BY ts, read_id) AS department,
               count(*) AS n_reads,
               (last(status ORDER BY ts, read_id) IS NOT DISTINCT FROM 'Sold')::INT AS sold
        FROM reads GROUP BY serial
    )
"""

RATES_OF_ITEMS = """
    item_days AS (
        SELECT serial,
               unnest(generate_series(first_ts::DATE, last_ts::DATE, INTERVAL 1 DAY))::DATE AS day,
               zone, item_group, sold, first_ts, last_ts
        FROM items
    ),
    cells AS (
        SELECT day, zone, item_group,
               count(*) FILTER (sold = 1 AND day = last_ts::DATE) AS n_sold, count(*) AS n_present
        FROM item_days GROUP BY ALL
    ),
    rates AS (SELECT *, n_sold / n_present AS conversion_rate FROM cells WHERE n_sold > 0)
"""

WITH_FEED = f"WITH reads AS (FROM tag_reads), {ITEMS_OF_READS}, {RATES_OF_ITEMS}"


def _read_item_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.build_item_spans(read_feed_items(spark, data_dir, "item_group"))


def item_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's time range, first zone, latest attributes, read count and sold flag."""
    return read_feed_items(spark, data_dir, *items.ALL_ATTRIBUTES)


ITEM_LIFECYCLE_SQL = f"{WITH_FEED} FROM items"


def item_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item for each day it was in the store."""
    return items.explode_item_days(read_feed_items(spark, data_dir, "item_group"))


ITEM_DAYS_SQL = f"{WITH_FEED} SELECT serial, day, zone, item_group, sold FROM item_days"


def reads_with_final_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each read to its item's latest product group, to identify reclassified items."""
    reads = read_table(spark, data_dir, "tag_reads").select(
        "read_id", "serial", "item_group"
    )
    return items.with_final_group(reads, read_feed_items(spark, data_dir, "item_group"))


READS_WITH_FINAL_GROUP_SQL = f"""{WITH_FEED}
    SELECT read_id, serial, reads.item_group, items.item_group AS final_group,
           reads.item_group IS DISTINCT FROM items.item_group AS regrouped
    FROM reads JOIN items USING (serial)
"""


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items present per day, zone and product group."""
    return conversion.aggregate_daily_counts(_read_item_spans(spark, data_dir)).drop(
        "n_sold"
    )


DAILY_PRESENCE_SQL = f"{WITH_FEED} SELECT day, zone, item_group, n_present FROM cells"


def daily_sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items whose final status is sold, per day, zone and product group."""
    return conversion.count_daily_sales(read_feed_items(spark, data_dir, "item_group"))


DAILY_SOLD_ITEMS_SQL = f"{WITH_FEED} SELECT day, zone, item_group, n_sold FROM rates"


def daily_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate (sold / present) for each day, zone and group with a sale."""
    return conversion.compute_conversion_rates(_read_item_spans(spark, data_dir))


DAILY_CONVERSION_RATE_SQL = f"{WITH_FEED} FROM rates"


def conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows for the conversion model directly from the feed."""
    return conversion.build_conversion_features(
        read_feed_items(spark, data_dir, "item_group")
    )


CONVERSION_FEATURES_SQL = f"""{WITH_FEED}
    SELECT {CALENDAR_OF_DAY}, zone, item_group, conversion_rate AS label FROM rates
"""


def conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and mean daily conversion rates by month, zone and group, with subtotals."""
    return conversion.compute_monthly_rollup(
        conversion.aggregate_daily_counts(_read_item_spans(spark, data_dir))
    )


CONVERSION_ROLLUP_SQL = f"""{WITH_FEED}
    SELECT date_trunc('month', day)::DATE AS month_start, level,
           CASE WHEN level IN ('zone_group', 'zone') THEN zone END AS zone,
           CASE WHEN level IN ('zone_group', 'group') THEN item_group END AS item_group,
           sum(n_sold)::BIGINT AS n_sold, sum(n_present)::BIGINT AS item_days,
           sum(n_sold) / sum(n_present) AS pooled_rate,
           avg(n_sold / n_present) FILTER (n_sold > 0) AS mean_daily_rate
    FROM (SELECT *, unnest(['zone_group', 'zone', 'group', 'all']) AS level FROM cells)
    GROUP BY 1, 2, 3, 4
"""


def rolling_week_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate over a trailing seven-day window, including days with no sales."""
    return conversion.compute_rolling_conversion(
        conversion.aggregate_daily_counts(_read_item_spans(spark, data_dir))
    )


ROLLING_WEEK_CONVERSION_SQL = f"""{WITH_FEED}
    SELECT day, zone, item_group, (sum(n_sold) OVER week)::BIGINT AS n_sold,
           (sum(n_present) OVER week)::BIGINT AS item_days,
           sum(n_sold) OVER week / sum(n_present) OVER week AS rate
    FROM cells
    WINDOW week AS (PARTITION BY zone, item_group ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
"""


def top_groups_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling product groups per zone and week."""
    return stock.rank_best_selling_groups(
        read_feed_items(spark, data_dir, "item_group")
    )


TOP_GROUPS_PER_ZONE_SQL = f"""{WITH_FEED},
    sales AS (
        SELECT date_trunc('week', last_ts)::DATE AS week_start, zone, item_group, count(*) AS n_sold
        FROM items WHERE sold = 1 GROUP BY ALL
    )
    SELECT week_start, zone,
           (row_number() OVER (week ORDER BY n_sold DESC, item_group NULLS LAST))::INT AS place,
           item_group, n_sold, n_sold / sum(n_sold) OVER week AS share
    FROM sales WINDOW week AS (PARTITION BY week_start, zone) QUALIFY place <= 3
"""


def sell_through_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through rate, reads per item and median days to sale by department and brand."""
    return stock.compute_sell_through(
        read_feed_items(spark, data_dir, "department", "brand")
    )


SELL_THROUGH_BY_BRAND_SQL = f"""{WITH_FEED}
    SELECT department, brand, count(*) AS n_items, sum(sold)::BIGINT AS n_sold,
           avg(sold) AS sell_through, avg(n_reads) AS mean_reads,
           median(last_ts::DATE - first_ts::DATE) FILTER (sold = 1) AS median_days_to_sale
    FROM items GROUP BY ALL
"""


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items in stock at each month end, by zone and age in weeks."""
    return stock.compute_month_end_stock_ages(read_feed_items(spark, data_dir))


STOCK_AGEING_SQL = f"""{WITH_FEED}
    SELECT day AS month_end, zone, ((day - first_ts::DATE) // 7)::INT AS age_weeks,
           count(*) AS n_items, sum(sold)::BIGINT AS n_finally_sold
    FROM item_days WHERE day = last_day(day) GROUP BY 1, 2, 3
"""
