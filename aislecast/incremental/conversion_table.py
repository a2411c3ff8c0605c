"""Daily conversion rates, updated incrementally from new and late-arriving reads.

A read can extend an item's lifecycle, change its zone or group, or reverse its sale. Each affected
item's previous contribution is therefore subtracted from the stored (day, zone, group) cells and
its new one is added. Only cells whose counts change are written; unaffected items are never
re-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aislecast.incremental.item_table import FEED_ORDERING, ItemTable
from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.operators.conversion import (
    CELL_KEYS,
    aggregate_daily_counts,
    build_item_spans,
)
from aislecast.operators.items import with_sold_flag

_CELL_KEY_SCHEMA = "day date, zone string, item_group string"
_COUNTS_SCHEMA = "n_sold bigint, n_present bigint"
RATES_SCHEMA = f"{_CELL_KEY_SCHEMA}, {_COUNTS_SCHEMA}, conversion_rate double"
CHANGES_SCHEMA = (
    f"{_CELL_KEY_SCHEMA}, action string, old_sold bigint, old_present bigint, new_sold bigint, "
    "new_present bigint"
)


class ConversionTable:
    """The ``rates`` table, along with the ``items`` and ``cells`` tables it is derived from."""

    def __init__(self, table_store: VersionedTableStore):
        self._ledger = table_store
        self._items = ItemTable(table_store, FEED_ORDERING, ["item_group"])
        self._cells = KeyedTable(
            table_store,
            "cells",
            _CELL_KEY_SCHEMA,
            _COUNTS_SCHEMA,
            is_live="n_present > 0",
        )
        self._rates = KeyedTable(
            table_store,
            "rates",
            _CELL_KEY_SCHEMA,
            f"{_COUNTS_SCHEMA}, conversion_rate double",
            is_live="n_sold > 0",
        )

    def read(self) -> DataFrame:
        """Return the current conversion rates."""
        return self._rates.read()

    def refresh(self, delivery: str, reads_df: DataFrame) -> DataFrame:
        """Apply a named delivery of reads idempotently and return its rate changes."""
        if not self._ledger.has(delivery):
            with self._ledger.step(delivery) as txn:
                self.apply_changes(
                    txn, txn.append("changes", self.take_in(txn, reads_df))
                )
        return self._ledger.read_added(delivery, "changes", CHANGES_SCHEMA)

    def take_in(self, txn: Transaction, reads_df: DataFrame) -> DataFrame:
        """Merge reads into items and cells; return the rate inserts, updates and deletes."""
        item_changes_df = self._items.merge(txn, with_sold_flag(reads_df))
        deltas_df = aggregate_daily_counts(
            build_item_spans(item_changes_df, col("sign"))
        )
        cells_df = self._cells.add(
            txn, deltas_df.filter("n_sold <> 0 OR n_present <> 0")
        )
        had_sale = col("before.n_sold") > 0
        has_sale = col("n_sold") > 0
        action = (
            when(had_sale & has_sale, "update")
            .when(has_sale, "insert")
            .otherwise("delete")
        )
        return cells_df.filter(had_sale | has_sale).select(
            *CELL_KEYS,
            action.alias("action"),
            when(had_sale, col("before.n_sold")).alias("old_sold"),
            when(had_sale, col("before.n_present")).alias("old_present"),
            when(has_sale, col("n_sold")).alias("new_sold"),
            when(has_sale, col("n_present")).alias("new_present"),
        )

    def apply_changes(self, txn: Transaction, changes_df: DataFrame) -> None:
        """Upsert the changed rates. Counts are overwritten, so the operation is idempotent."""
        rates_df = changes_df.select(
            *CELL_KEYS,
            col("new_sold").alias("n_sold"),
            col("new_present").alias("n_present"),
            (col("new_sold") / col("new_present")).alias("conversion_rate"),
        )
        self._rates.upsert(txn, rates_df)
