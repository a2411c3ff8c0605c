"""Merge-on-read upserts for versioned tables. Each transaction writes only the changed rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    broadcast,
    col,
    explode,
    left,
    lit,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.operators.joins import join_null_safe
from aislecast.operators.measuring import Measured, checkpoint_and_measure
from aislecast.operators.ordering import sort_aggregate
from aislecast.session import preferred_settings
from aislecast.sources.tables import empty_table, read_parquet

# Keep Parquet pages small, since a page is the smallest unit that a lookup can read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
_MAX_IN_FILTER_VALUES = 400
# Spark pushes longer IN lists down to Parquet in a form that prunes only by their min and max.
_VALUES_PER_IN_LIST = 10
_MAX_RANGES = 64
_MAX_PREFIX_CHARS = 24


class KeyedTable:
    """A table with one row per key and last-write-wins semantics.

    A row that does not satisfy the SQL predicate ``is_live`` is a tombstone that deletes its key.
    Changes are appended to ``<name>_recent``, which is compacted when it exceeds ``max_parts``
    parts. The base table is rewritten only once the changes reach a quarter of its row count.

    Files are sorted by the first key column, such as the day or the serial. Lookups filter on
    specific values or ranges of that column, so Parquet statistics can prune files and pages
    that contain no matches.
    """

    def __init__(
        self,
        table_store: VersionedTableStore,
        name: str,
        keys: str,
        values: str,
        is_live: str = "true",
        max_parts: int = 16,
    ):
        self._ledger = table_store
        self._name = name
        self._recent = f"{name}_recent"
        self._keys = StructType.fromDDL(keys).names
        self._values = StructType.fromDDL(values).names
        self._schema = f"{keys}, {values}, revision int"
        self._is_live = is_live
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        versions_df = self.every_version()
        return self._live(
            self._latest(versions_df) if len(self._parts()) > 1 else versions_df
        )

    def every_version(self) -> DataFrame:
        """Return all stored row versions as a plain scan that supports predicate pushdown."""
        return read_parquet(self._ledger.spark, self._parts(), self._schema)

    def rows_of(self, lookup: Measured, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``lookup`` on the first key and any other ``keys``.

        If the lookup keys are small enough to broadcast, unmatched rows are not shuffled.
        """
        keys_df = lookup.rows.select(*keys)
        keys_df = broadcast(keys_df) if lookup.fits_broadcast else keys_df.hint("merge")
        pruned_df = self.every_version().filter(
            _build_pruning_predicate(lookup.rows, self._keys[0])
        )
        return self._live(
            self._latest(join_null_safe(pruned_df, keys_df, keys, "semi"))
        )

    def upsert(self, txn: Transaction, updates_df: DataFrame) -> DataFrame:
        """Insert, update or delete the given rows, and return them as written."""
        versioned_df = self._sorted(updates_df.withColumn("revision", lit(txn.number)))
        with preferred_settings(updates_df.sparkSession, _SMALL_PAGE_OPTIONS):
            written_df = txn.append(self._recent, versioned_df)
        if len(self._ledger.parts(self._recent)) >= self._max_parts:
            with preferred_settings(self._ledger.spark, _SMALL_PAGE_OPTIONS):
                self._compact(txn, written_df)
        return written_df.drop("revision")

    def merge(
        self,
        txn: Transaction,
        updates_df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Merge updates into the stored rows, using one aggregate function per value column.

        Returns the merged rows with a ``before`` struct of previous values (null for new keys).
        """
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        existing_df = self.read()
        if self._parts():
            batch = checkpoint_and_measure(
                sort_aggregate(updates_df, self._keys, *agg_exprs)
            )
            updates_df = batch.rows
            existing_df = self.rows_of(batch, self._keys)
        existing_df = existing_df.withColumn("before", struct(*self._values))
        combined_df = updates_df.unionByName(existing_df, allowMissingColumns=True)
        before = any_value("before", ignoreNulls=True).alias("before")
        return self.upsert(
            txn, sort_aggregate(combined_df, self._keys, *agg_exprs, before)
        )

    def add(self, txn: Transaction, deltas_df: DataFrame) -> DataFrame:
        """Merge deltas into the stored rows by summing every value column."""
        return self.merge(txn, deltas_df, dict.fromkeys(self._values, F.sum))

    def _compact(self, txn: Transaction, written_df: DataFrame) -> None:
        base_df, recent_df = (
            self._ledger.read(t, self._schema) for t in (self._name, self._recent)
        )
        recent_df = recent_df.union(written_df.select(*recent_df.columns))
        if 4 * recent_df.count() < base_df.count():
            txn.replace(self._recent, self._sorted(self._latest(recent_df)))
        else:
            compacted_df = self._latest(base_df.union(recent_df)).filter(self._is_live)
            txn.replace(self._name, self._sorted(compacted_df))
            txn.replace(self._recent, empty_table(self._ledger.spark, self._schema))

    def _parts(self) -> list[str]:
        return self._ledger.parts(self._name) + self._ledger.parts(self._recent)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._keys[0])

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._values, "revision"), "revision").alias(
            "newest"
        )
        return sort_aggregate(df, self._keys, latest_row).select(
            *self._keys, "newest.*"
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_live).drop("revision")


def _build_pruning_predicate(lookup_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least every ``key`` value in ``lookup_df``."""
    column = col(key)
    data_type = lookup_df.schema[key].dataType
    values = (
        lookup_df.select(column.cast("string"))
        .dropna()
        .distinct()
        .take(_MAX_IN_FILTER_VALUES + 1)
    )
    if len(values) > _MAX_IN_FILTER_VALUES:
        ranges = [
            [lit(bound).cast(data_type) for bound in bounds]
            for bounds in _collect_key_ranges(lookup_df, key)
        ]
        return reduce(
            or_, [column.between(*bounds) for bounds in ranges], column.isNull()
        )
    literals = [lit(value).cast(data_type) for (value,) in values]
    offsets = range(0, len(literals), _VALUES_PER_IN_LIST)
    in_filters = [
        column.isin(literals[offset : offset + _VALUES_PER_IN_LIST])
        for offset in offsets
    ]
    return reduce(or_, in_filters, column.isNull())


def _collect_key_ranges(lookup_df: DataFrame, key: str) -> list[Row]:
    """Collect the min and max key per prefix as strings, up to about ``_MAX_RANGES`` pairs.

    New serials and recent dates share long prefixes. Grouping by prefix gives the few old values
    their own narrow ranges, instead of widening a single range to span the whole history.
    """
    prefix = left(col("value").cast("string"), "length")
    values_df = lookup_df.select(col(key).alias("value")).dropna()
    candidates_df = values_df.withColumn(
        "length", explode(sequence(lit(0), lit(_MAX_PREFIX_CHARS)))
    )
    counts_df = candidates_df.groupBy("length").agg(
        approx_count_distinct(prefix).alias("n_ranges")
    )
    (prefix_length,) = (
        counts_df.filter(col("n_ranges") <= _MAX_RANGES).agg(F.max("length")).first()
    )
    by_prefix = values_df.withColumn("length", lit(prefix_length)).groupBy(
        prefix.alias("prefix")
    )
    bounds_df = by_prefix.agg(
        F.min("value").cast("string"), F.max("value").cast("string")
    )
    return bounds_df.drop("prefix").collect()
