"""Aggregate the events of tagged items into one row per item.

An event is a read or a snapshot: ``serial``, ``ts``, ``zone``, ``sold`` and further attributes.
An item takes its zone from its first event, so that a sale is not attributed to the checkout or
exit, and everything else from its last. Both are min/max aggregates, which Spark partially
aggregates before the shuffle, so a frequently read tag does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, struct, when

from aislecast.functions.dates import store_local_date
from aislecast.functions.parsing import sold_flag
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.operators.ordering import sort_aggregate

# Sort keys for an item's events. Log lines have no id, so a sale sorts last on a timestamp tie.
FEED_ORDER = ("ts", "read_id")
SNAPSHOT_ORDER = ("ts", "snapshot_id")
LOG_ORDER = ("ts", "sold", "zone", "item_group")

ALL_ATTRIBUTES = ("item_group", "brand", "department")


def with_sold_flag(reads: DataFrame) -> DataFrame:
    """Add a ``sold`` flag (1 or 0) to the typed feed, derived from ``status``."""
    return reads.withColumn("sold", sold_flag(col("status")))


def first_last_structs(
    order_by: Sequence[str], attributes: Sequence[str]
) -> tuple[Column, Column]:
    """Build two structs whose minimum and maximum give an item's first and last event."""
    first = struct(*dict.fromkeys([*order_by, "zone"]))
    last = struct(*dict.fromkeys([*order_by, *attributes, "sold"]))
    return first, last


def flatten_first_last(
    df: DataFrame, attributes: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten the ``first`` and ``last`` structs into item columns."""
    return df.select(
        *extra_keys,
        "serial",
        col("first.ts").alias("first_ts"),
        col("last.ts").alias("last_ts"),
        "first.zone",
        *[f"last.{name}" for name in attributes],
        "n_reads",
        "last.sold",
    )


def aggregate_items(
    events: DataFrame,
    order_by: Sequence[str],
    attributes: Sequence[str] = ("item_group",),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per serial and ``extra_keys``. Nulls are not filled from other events."""
    first, last = first_last_structs(order_by, attributes)
    aggregates = (
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        count("*").alias("n_reads"),
    )
    first_last = sort_aggregate(events, ["serial", *extra_keys], *aggregates)
    return flatten_first_last(first_last, attributes, extra_keys)


def items_from_feed(
    reads: DataFrame, attributes: Sequence[str] = ("item_group",)
) -> DataFrame:
    """Aggregate the typed feed into items. Only the given attributes are read and shuffled."""
    return aggregate_items(with_sold_flag(reads), FEED_ORDER, attributes)


def filter_sold_items(items: DataFrame) -> DataFrame:
    """Return the items whose last event is a sale."""
    return items.filter(col("sold") == 1)


def explode_item_days(items: DataFrame) -> DataFrame:
    """Return one row per item and day from its first to its last read, including unread days."""
    days = sequence(store_local_date("first_ts"), store_local_date("last_ts"))
    return items.select(
        "serial", explode(days).alias("day"), "zone", "item_group", "sold"
    )


def with_final_group(reads: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item's final product group to each read, and flag reads whose group differs."""
    final_groups = checkpoint_and_measure(
        items.select("serial", col("item_group").alias("final_group"))
    )
    is_regrouped = ~col("item_group").eqNullSafe(col("final_group"))
    return lookup(reads, final_groups, ["serial"]).withColumn("regrouped", is_regrouped)


def reconcile_items(read_items: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    """Compare each serial's zone, group and sold flag between the feed and the snapshots."""

    def select_state(items: DataFrame, source: str) -> DataFrame:
        state = struct("zone", col("item_group").alias("group"), "sold")
        return items.filter(col("serial").isNotNull()).select(
            "serial", state.alias(source)
        )

    read, snapshot = col("read"), col("snapshot")
    verdict = (
        when(snapshot.isNull(), "reads_only")
        .when(read.isNull(), "snapshots_only")
        .when(read == snapshot, "agree")
        .otherwise("differ")
    )
    joined = select_state(read_items, "read").join(
        select_state(snapshot_items, "snapshot"), "serial", "full"
    )
    return joined.select(
        "serial",
        *[
            col(f"{source}.{field}").alias(f"{source}_{field}")
            for source in ("read", "snapshot")
            for field in ("zone", "group", "sold")
        ],
        verdict.alias("verdict"),
    )
