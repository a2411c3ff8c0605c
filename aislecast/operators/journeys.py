"""Reports on activity between an item's first and last read: stays, moves and reversed sales.

Item aggregation keeps only the first and last read; these reports cover the reads in between.
All take the typed feed as input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    first,
    lead,
    struct,
    when,
    xxhash64,
)

from aislecast.functions.dates import store_local_date
from aislecast.functions.parsing import sold_flag
from aislecast.operators.intervals import compute_daily_totals
from aislecast.operators.items import FEED_ORDER, with_sold_flag
from aislecast.operators.ordering import SlicedWindow
from aislecast.session import get_shuffle_partitions


def compute_zone_stays(reads: DataFrame) -> DataFrame:
    """Sessionize each item's consecutive reads in the same zone into stays, numbered from 1."""
    window = _item_window(reads, "zone")
    is_move = _changes_zone()
    with_moves = window.with_running_total(
        window.with_next("zone"), "moves", is_move.cast("long")
    )
    stay_no = col("moves") - is_move.cast("long") + 1
    return with_moves.groupBy("serial", stay_no.alias("stay_no"), "zone").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n_reads"),
        F.max(when(is_move, col("next.ts"))).alias("next_ts"),
    )


def count_zone_transitions(reads: DataFrame) -> DataFrame:
    """Count moves, distinct items and items that end up sold, per origin and destination zone."""
    window = _item_window(with_sold_flag(reads), "zone", "sold")
    read_pairs = window.with_next("zone", final=struct(*FEED_ORDER, "sold"))
    per_item = (
        read_pairs.filter(_changes_zone())
        .groupBy(
            "serial", col("zone").alias("from_zone"), col("next.zone").alias("to_zone")
        )
        .agg(count("*").alias("moves"), F.max("final.sold").alias("sold"))
    )
    return per_item.groupBy("from_zone", "to_zone").agg(
        F.sum("moves").alias("n_moves"),
        count("*").alias("n_items"),
        F.sum("sold").alias("n_sold_items"),
    )


def find_reversed_sales(reads: DataFrame) -> DataFrame:
    """Find sale reads whose next read is not a sale, and flag whether the item sold again."""
    window = _item_window(reads, "status", "zone")
    is_sale = sold_flag(col("status")) == 1
    sort_key = struct(*FEED_ORDER)
    read_pairs = window.with_next("status", "zone", last_sale=when(is_sale, sort_key))
    is_reversed = col("next").isNotNull() & (sold_flag(col("next.status")) == 0)
    return read_pairs.filter(is_sale & is_reversed).select(
        "read_id",
        "serial",
        col("ts").alias("sold_ts"),
        col("next.ts").alias("back_ts"),
        col("next.status").alias("back_status"),
        col("next.zone").alias("back_zone"),
        (col("last_sale") > sort_key).alias("sold_again"),
    )


def compute_daily_zone_stock(reads: DataFrame) -> DataFrame:
    """Compute daily stock per zone, by each item's most recent zone and by its first zone.

    Reads are first aggregated to one row per day and item, so an item's window partition has at
    most one row per calendar day. They are shuffled in that order, where adjacent rows are
    similar and compress well. The serial's hash is a faster sort key but does not compress, so
    it is added after the shuffles.
    """
    zone_read = struct(*FEED_ORDER, "zone")
    item_days = reads.groupBy(store_local_date("ts").alias("first_day"), "serial").agg(
        F.min(zone_read)["zone"].alias("opening"),
        F.max(zone_read)["zone"].alias("closing"),
    )
    # Pin the partition count: AQE coalesces by compressed size, giving each sort more rows.
    by_item = item_days.repartition(
        get_shuffle_partitions(reads.sparkSession), "serial"
    )
    hashed = by_item.withColumn("serial_hash", xxhash64("serial"))
    window = Window.partitionBy("serial_hash", "serial").orderBy("first_day")
    last_day = coalesce(date_sub(lead("first_day").over(window), 1), "first_day")
    spans = hashed.withColumns(
        {"last_day": last_day, "home": first("opening").over(window)}
    )
    zone_spans = spans.selectExpr(
        "first_day",
        "last_day",
        "stack(2, closing, 1, 0, home, 0, 1) AS (zone, n_current, n_first)",
    )
    return compute_daily_totals(zone_spans, ["zone"], ["n_current", "n_first"])


def _item_window(reads: DataFrame, *columns: str) -> SlicedWindow:
    return SlicedWindow(
        reads.select("serial", *FEED_ORDER, *columns), "serial", FEED_ORDER
    )


def _changes_zone() -> Column:
    return col("next").isNotNull() & ~col("zone").eqNullSafe(col("next.zone"))
