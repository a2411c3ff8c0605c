"""An incremental item table that merges observations regardless of arrival order or batching.

Each row stores an item's first and last observations with their sort keys, so late-arriving
observations can be merged without reprocessing earlier ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, to_date, trunc

from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.operators.items import (
    ALL_ATTRIBUTES,
    FEED_ORDER,
    SNAPSHOT_ORDER,
    first_last_structs,
    flatten_first_last,
    with_sold_flag,
)


@dataclass(frozen=True)
class ObservationOrdering:
    """The sort columns and their schema for one type of observation."""

    order: Sequence[str]
    order_schema: str


FEED_ORDERING = ObservationOrdering(FEED_ORDER, "ts: timestamp_ntz, read_id: bigint")
SNAPSHOT_ORDERING = ObservationOrdering(
    SNAPSHOT_ORDER, "ts: timestamp, snapshot_id: bigint"
)


class ItemTable:
    """The ``items`` table in a ``VersionedTableStore``."""

    def __init__(
        self,
        table_store: VersionedTableStore,
        kind: ObservationOrdering,
        attributes: Sequence[str],
    ):
        self._order = kind.order
        self._attributes = attributes
        last_schema = ", ".join(
            [kind.order_schema, *[f"{name}: string" for name in attributes]]
        )
        self._table = KeyedTable(
            table_store,
            "items",
            keys="serial string",
            values=f"first struct<{kind.order_schema}, zone: string>, "
            f"last struct<{last_schema}, sold: int>, n_reads bigint",
        )

    def read(self) -> DataFrame:
        """Return the stored items in the output format of ``aggregate_items``."""
        return flatten_first_last(self._table.read(), self._attributes)

    def merge(self, txn: Transaction, observations_df: DataFrame) -> DataFrame:
        """Merge observations and return signed change rows for updating downstream aggregates.

        Each affected item's previous state has ``sign`` -1 and its new state has ``sign`` 1.
        """
        first, last = first_last_structs(self._order, self._attributes)
        updates_df = observations_df.select(
            "serial", first.alias("first"), last.alias("last"), lit(1).alias("n_reads")
        )
        merged_df = self._table.merge(
            txn, updates_df, {"first": F.min, "last": F.max, "n_reads": F.sum}
        )
        changes_df = merged_df.selectExpr(
            "serial",
            "stack(2, -1, before.first, before.last, before.n_reads, 1, first, last, n_reads)"
            " AS (sign, first, last, n_reads)",
        )
        return flatten_first_last(
            changes_df.dropna(subset="n_reads"), self._attributes, ["sign"]
        )


class ItemLifecycles:
    """Item lifecycles built from the typed feed and stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = VersionedTableStore(spark, folder)
        self._items = ItemTable(self._ledger, FEED_ORDERING, ALL_ATTRIBUTES)

    def read(self) -> DataFrame:
        """Return the items as of the last committed delivery."""
        return self._items.read()

    def merge_delivery(self, delivery: str, reads_df: DataFrame) -> None:
        """Upsert items from a delivery of reads, skipping deliveries that are already merged."""
        if not self._ledger.has(delivery):
            with self._ledger.step(delivery) as txn:
                self._items.merge(txn, with_sold_flag(reads_df))

    def merge_by_arrival_month(self, reads_df: DataFrame) -> None:
        """Merge complete months of the feed, one delivery per ``received_at`` month."""
        arrival_month = trunc(to_date("received_at"), "month")
        for (start,) in sorted(reads_df.select(arrival_month).distinct().collect()):
            received_at = col("received_at")
            in_month = (received_at >= lit(start)) & (
                received_at < add_months(lit(start), 1)
            )
            self.merge_delivery(f"{start:%Y-%m}", reads_df.filter(in_month))
