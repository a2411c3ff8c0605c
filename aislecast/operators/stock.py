"""Merchandising reports: best sellers, sell-through, stock age and projected depletion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    last_day,
    lit,
    months_between,
    percentile,
    sequence,
    struct,
    trunc,
    when,
)

from aislecast.functions.dates import store_local_date, week_start
from aislecast.operators.items import filter_sold_items
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.operators.ordering import top_n_per_key


def rank_best_selling_groups(items: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` best-selling product groups per week and zone, with their sales share."""
    keys = ["week_start", "zone"]
    sales = (
        filter_sold_items(items)
        .groupBy(
            week_start(store_local_date("last_ts")).alias("week_start"),
            "zone",
            "item_group",
        )
        .agg(count("*").alias("n_sold"))
        .withColumn(
            "share", col("n_sold") / F.sum("n_sold").over(Window.partitionBy(*keys))
        )
    )
    top_groups = top_n_per_key(
        sales, keys, [desc("n_sold"), asc_nulls_last("item_group")], top_n
    )
    return top_groups.select(*keys, "place", "item_group", "n_sold", "share")


def compute_sell_through(items: DataFrame) -> DataFrame:
    """Compute sell-through rate, reads per item and median days to sale by department and brand.

    Items are pre-aggregated by days to sale, so the exact median needs one entry per distinct
    duration rather than one per item.
    """
    keys = ["department", "brand"]
    days_to_sale = when(
        col("sold") == 1,
        datediff(store_local_date("last_ts"), store_local_date("first_ts")),
    )
    duration_counts = items.groupBy(*keys, days_to_sale.alias("days")).agg(
        count("*").alias("items"),
        F.sum("sold").alias("sold"),
        F.sum("n_reads").alias("reads"),
    )
    return duration_counts.groupBy(*keys).agg(
        F.sum("items").alias("n_items"),
        F.sum("sold").alias("n_sold"),
        (F.sum("sold") / F.sum("items")).alias("sell_through"),
        (F.sum("reads") / F.sum("items")).alias("mean_reads"),
        percentile("days", 0.5, col("items")).alias("median_days_to_sale"),
    )


def compute_month_end_stock_ages(items: DataFrame) -> DataFrame:
    """Count items in stock at each month end, by zone and age in whole weeks since first read."""
    first_month, last_month = (
        trunc(store_local_date(ts), "month") for ts in ("first_ts", "last_ts")
    )
    month_offsets = sequence(
        lit(0), months_between(last_month, first_month).cast("int")
    )
    month_end_stock = (
        items.withColumn("months_on", explode(month_offsets))
        .withColumn("month_end", last_day(add_months(first_month, "months_on")))
        .filter(col("month_end") <= store_local_date("last_ts"))
    )
    age_weeks = floor(datediff("month_end", store_local_date("first_ts")) / 7).cast(
        "int"
    )
    return month_end_stock.groupBy(
        "month_end", "zone", age_weeks.alias("age_weeks")
    ).agg(count("*").alias("n_items"), F.sum("sold").alias("n_finally_sold"))


def compute_current_stock(items: DataFrame, inactivity_days: int) -> DataFrame:
    """Count unsold items per zone and group, last read under ``inactivity_days`` before ``today``.

    ``today`` is the latest read date across all items. Counts are pre-aggregated by last read
    date, so the item aggregation runs only once.
    """
    by_last_day = items.groupBy(
        "zone", "item_group", store_local_date("last_ts").alias("last_day")
    )
    n_unsold = count_if(col("sold") == 0).alias("n_unsold")
    counts = checkpoint_and_measure(by_last_day.agg(n_unsold), today=F.max("last_day"))
    dated_counts = counts.rows.withColumn(
        "today", lit(counts.statistics["today"]).cast("date")
    )
    in_stock = dated_counts.filter(
        datediff("today", "last_day") < inactivity_days
    ).filter("n_unsold > 0")
    return in_stock.groupBy("today", "zone", "item_group").agg(
        F.sum("n_unsold").alias("n_stock")
    )


def project_stock_depletion(daily_rates: DataFrame) -> DataFrame:
    """Project sales and closing stock by applying each day's ``rate`` to the remaining ``n_stock``.

    A null rate makes both projections null for that day and all later days.
    """
    window = Window.partitionBy("zone", "item_group").orderBy("day")
    prior_days_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Wrap the rate in a struct so collect_list keeps nulls and they propagate to the result.
    daily_rates = daily_rates.withColumn(
        "earlier", collect_list(struct("rate")).over(prior_days_window)
    )
    initial_stock = col("n_stock").cast("double")
    rate = col("rate")
    opening_stock = aggregate(
        "earlier", initial_stock, lambda acc, day: acc - acc * day["rate"]
    )
    return daily_rates.select(
        *["day", "zone", "item_group", "n_stock", "rate"],
        (opening_stock * rate).alias("expected_sold"),
        (opening_stock - opening_stock * rate).alias("expected_left"),
    )
