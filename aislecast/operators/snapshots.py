"""Aggregate sales per zone and day from the tracking database's snapshots.

There are two counting variants. ``all_status`` aggregates all snapshots, so an item's latest status
determines whether it is sold, and it is attributed to the zone where it was first seen.
``sold_only`` aggregates only sale snapshots, so an item counts if it was ever sold, and it is
attributed to the zone of its first sale.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from aislecast.functions.dates import (
    calendar_features,
    date_sequence,
    utc_date,
    utc_timestamp_literal,
)
from aislecast.functions.parsing import SOLD_STATUS, sold_flag
from aislecast.operators.items import SNAPSHOT_ORDER, aggregate_items
from aislecast.sources.tables import single_row_df

MERCHANDISE_GROUP_ID = 3
ALL_STATUS = "all_status"
SOLD_ONLY = "sold_only"

_STAGES = ("snapshots", "items", "zone_days", "zone_group_days")


def flatten(
    snapshots: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    group_id: int = MERCHANDISE_GROUP_ID,
    sold_only: bool = False,
) -> DataFrame:
    """Filter snapshots to ``group_id`` and the time range ``[start, end)``, then flatten them.

    The filters use stored columns, so they can be pushed down to the source.
    """
    time = col("time")
    status = col("value.status.value")
    predicate = time.isNotNull() & (col("value.groupId") == group_id)
    if start is not None:
        predicate &= time >= utc_timestamp_literal(start)
    if end is not None:
        predicate &= time < utc_timestamp_literal(end)
    if sold_only:
        predicate &= status == SOLD_STATUS
    return snapshots.filter(predicate).select(
        "snapshot_id",
        col("value.serialNumber").alias("serial"),
        time.alias("ts"),
        col("value.zone.value.name").alias("zone"),
        col("value.sGroup.value").alias("item_group"),
        sold_flag(status).alias("sold"),
    )


def get_latest_item_states(flat_snapshots: DataFrame) -> DataFrame:
    """Return each item's latest state and first zone. Null serials are grouped as one item."""
    return aggregate_items(flat_snapshots, SNAPSHOT_ORDER).select(
        "serial", "last_ts", "zone", "item_group", "sold"
    )


def aggregate_zone_sales(
    flat_snapshots: DataFrame, attributes: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Count items, sales and snapshots by last UTC day, first zone and latest ``attributes``."""
    items = aggregate_items(flat_snapshots, SNAPSHOT_ORDER, attributes, by)
    return items.groupBy(
        *by, utc_date("last_ts").alias("day"), "zone", *attributes
    ).agg(
        count("*").alias("n_items"),
        F.sum("sold").alias("n_sold"),
        F.sum("n_reads").alias("n_snapshots"),
    )


def build_sales_features(sales: DataFrame) -> DataFrame:
    """Build training rows of calendar features and zone, labeled with items sold (possibly 0)."""
    daily_sales = sales.groupBy("day", "zone").agg(
        F.sum("n_sold").cast("double").alias("label")
    )
    return daily_sales.select(*calendar_features("day"), "zone", "label")


def build_gap_filled_features(
    flat_snapshots: DataFrame, start: date, end: date
) -> DataFrame:
    """Build training rows for every zone and day in ``[start, end)``.

    Missing days are filled with a label of 0 and have ``observed`` set to false.
    """
    # Each zone's map has at most one entry per day in the range.
    sales_by_day = map_from_entries(collect_list(struct("day", "n_sold")))
    zone_series = (
        aggregate_zone_sales(flat_snapshots)
        .groupBy("zone")
        .agg(sales_by_day.alias("series"))
    )
    zone_days = zone_series.withColumn(
        "day", explode(date_sequence(lit(start), date_sub(lit(end), 1)))
    )
    n_sold = try_element_at("series", "day")
    return zone_days.select(
        *calendar_features("day"),
        "zone",
        coalesce(n_sold, lit(0)).cast("double").alias("label"),
        n_sold.isNotNull().alias("observed"),
    )


def explode_variants(flat_snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot to one row per applicable ``variant``, so both share a single scan."""
    variants = F.slice(lit([ALL_STATUS, SOLD_ONLY]), 1, col("sold") + 1)
    return flat_snapshots.withColumn("variant", explode(variants))


def stage_counts(group_sales: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Compute row counts for each extraction stage from sales per variant, day, zone and group."""
    counts = group_sales.groupBy("variant").agg(
        F.sum("n_snapshots").alias("snapshots"),
        F.sum("n_items").alias("items"),
        count_distinct(struct("day", "zone")).alias("zone_days"),
        count("*").alias("zone_group_days"),
    )
    # Variants with no snapshots still report every stage, with a count of 0.
    requested_variants = single_row_df(counts.sparkSession).select(
        explode(lit(list(variants))).alias("variant")
    )
    padded_counts = counts.unionByName(
        requested_variants, allowMissingColumns=True
    ).fillna(0)
    unpivoted = padded_counts.unpivot("variant", list(_STAGES), "stage", "n_rows")
    return unpivoted.groupBy("variant", "stage").agg(F.sum("n_rows").alias("n_rows"))


def reconcile_sales(flat_snapshots: DataFrame) -> DataFrame:
    """Compare counts of items ever sold and items whose final status is sold, per day and zone.

    Only rows where at least one count is nonzero are returned.
    """
    sales = aggregate_zone_sales(
        explode_variants(flat_snapshots), by=["variant"]
    ).filter(col("n_sold") > 0)
    n_ever_sold, n_finally_sold = (
        F.sum(when(col("variant") == variant, col("n_sold")).otherwise(0))
        for variant in (SOLD_ONLY, ALL_STATUS)
    )
    return sales.groupBy("day", "zone").agg(
        n_ever_sold.alias("n_ever_sold"),
        n_finally_sold.alias("n_finally_sold"),
        (n_ever_sold - n_finally_sold).alias("difference"),
    )
