"""Skew-tolerant operations on ordered rows: lead, running total and top N."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from aislecast.functions.parsing import prevent_filter_pushdown
from aislecast.operators.joins import join_null_safe
from aislecast.operators.measuring import (
    SAMPLES_PER_PORTION,
    checkpoint_and_measure,
    sample_for_skew,
)
from aislecast.session import get_task_row_limit

_SLICE = "_slice"
_SLICE_HASH = "_slice_hash"
_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SlicedWindow:
    """A window partitioned by ``key`` in ascending ``order_by``, with hot keys split into slices.

    A regular window sorts all rows of a key in one task. This class samples the data to choose
    split points for keys that are too large for that. Each slice is processed independently and
    gets cross-slice values from a summary with one row per slice. The sample size bounds the
    number of slices, so the checkpointed summary is small. Other keys are not split and need no
    summary.

    ``max_rows`` is a known upper bound on the rows per key. If it fits in one task, sampling is
    skipped. The methods return ``rows`` with helper columns, so select the columns you need.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        max_rows: int | None = None,
    ):
        self._key = key
        self._order = tuple(order_by)
        sort_keys = rows.select(key, *order_by)
        fits_one_task = max_rows is not None and max_rows <= get_task_row_limit(
            rows.sparkSession
        )
        self._cuts = [] if fits_one_task else _compute_split_points(sort_keys)
        sliced = _with_slices(rows, sort_keys.schema, self._cuts)
        # Sorting is fastest when the leading column has high cardinality.
        self.rows = sliced.withColumn(_SLICE_HASH, xxhash64(key, _SLICE))
        self._in_slice = Window.partitionBy(_SLICE_HASH, key, _SLICE).orderBy(*order_by)
        self._across_slices = Window.partitionBy(key).orderBy(_SLICE)

    def with_next(self, *columns: str, **max_exprs: Column) -> DataFrame:
        """Add ``next``, a struct of the sort columns and ``columns`` from the key's next row.

        Each of ``max_exprs`` adds a column with that expression's maximum over the whole key.
        Rows with the same key and sort columns are treated as duplicates, and only one is kept.
        """
        row = struct(*self._order, *columns)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        in_slice = {"next": lead(row).over(self._in_slice)}
        cross_slice = {"next": lead(F.min(row)).over(self._across_slices)}
        merge_exprs = {"next": coalesce("next", "_carried.next")}
        for name, expr in max_exprs.items():
            in_slice[name] = F.max(expr).over(self._in_slice.rowsBetween(*full_frame))
            cross_slice[name] = F.max(F.max(expr)).over(
                self._across_slices.rowsBetween(*full_frame)
            )
            merge_exprs[name] = greatest(name, f"_carried.{name}")

        # Duplicates cannot be split across slices. A repeated split point means that they fill
        # a whole slice, so deduplicate first.
        rows = (
            self.rows.distinct()
            if len(set(self._cuts)) < len(self._cuts)
            else self.rows
        )
        rows = self._completed(
            rows.withColumns(in_slice), self.rows, cross_slice, merge_exprs
        )
        next_sort_key = struct(*[col("next")[name].alias(name) for name in self._order])
        return rows.filter(
            col("next").isNull() | (next_sort_key != struct(*self._order))
        )

    def with_running_total(
        self, rows: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` per key, including the current row."""
        cumulative = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._completed(
            rows.withColumn(name, F.sum(value).over(cumulative)),
            rows,
            {name: F.sum(F.sum(value)).over(preceding_slices)},
            {name: col(name) + coalesce(f"_carried.{name}", lit(0))},
        )

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running_total(self.rows, name, lit(1))

    def _completed(
        self,
        rows: DataFrame,
        source: DataFrame,
        cross_slice: dict[str, Column],
        merge_exprs: dict[str, Column],
    ) -> DataFrame:
        """Merge per-slice results with values from the key's other slices."""
        if not self._cuts:
            return rows
        keys = [self._key, _SLICE]
        sliced = source.filter(_is_split_key(self._key, self._cuts))
        summary = sliced.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in cross_slice.items()]
        )
        summary = checkpoint_and_measure(
            summary.select(*keys, struct(*cross_slice).alias("_carried"))
        )
        right = (
            broadcast(summary.rows)
            if summary.fits_broadcast
            else summary.rows.hint("merge")
        )
        return (
            join_null_safe(rows, right, keys, "left")
            .withColumns(merge_exprs)
            .drop("_carried")
        )


def sort_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate, optimized for Spark's sort-based aggregation of strings and structs.

    The sort prefix is the first eight bytes of the leading key. Tags share long prefixes, so a
    hash of the keys is prepended to avoid most full comparisons. A leading store-local timestamp
    fits in the sort prefix and needs no hash.
    """
    if isinstance(rows.select(*keys).schema[0].dataType, TimestampNTZType):
        return rows.groupBy(*keys).agg(*aggregates)
    grouped = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(*aggregates).drop("_hash")


def get_rows_at_positions(
    rows: DataFrame, order_by: Sequence[Column | str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at a few positions near the start of the sort order, with 0-based ``row_no``.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    top_rows = rows.orderBy(*order_by).limit(max(positions) + 1)
    row_no = row_number().over(Window.orderBy(*order_by)) - 1
    numbered = top_rows.select(row_no.cast("long").alias("row_no"), "*")
    return numbered.filter(col("row_no").isin(*positions))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only a few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def _compute_split_points(sort_keys: DataFrame) -> list[str]:
    """Return the sampled rows that mark slice boundaries, in sort order, as JSON strings."""
    key, *order_by = sort_keys.columns
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ranked = sample_for_skew(sort_keys).withColumn("_rank", rank)
    split_points = ranked.filter(col("_rank") % SAMPLES_PER_PORTION == 0).orderBy(
        key, *order_by
    )
    as_json = to_json(struct(key, *order_by), _FULL_PRECISION)
    return [point for (point,) in split_points.select(as_json).collect()]


def _is_split_key(key: str, split_points: list[str]) -> Column:
    hot_keys = {json.loads(point).get(key) for point in split_points}
    is_hot_key = col(key).isin(*sorted(hot_keys - {None}))
    return is_hot_key | col(key).isNull() if None in hot_keys else is_hot_key


def _with_slices(
    rows: DataFrame, sort_schema: StructType, split_points: list[str]
) -> DataFrame:
    """Add each row's slice index by binary search over the split points; unsplit keys get 0."""
    sliced = rows.withColumn(_SLICE, lit(0))
    if not split_points:
        return sliced
    points = from_json(
        lit(f"[{','.join(split_points)}]"), ArrayType(sort_schema), _FULL_PRECISION
    )
    is_split = _is_split_key(sort_schema.names[0], split_points)
    sliced = sliced.withColumn("_place", when(is_split, struct(*sort_schema.names)))
    index = col(_SLICE)
    for power in reversed(range(len(split_points).bit_length())):
        at_or_after = col("_place") >= get(points, index + (2**power - 1))
        # Each step references the previous one three times, so the optimizer must not inline them.
        next_index = prevent_filter_pushdown(
            when(at_or_after, index + 2**power).otherwise(index)
        )
        sliced = sliced.withColumn(_SLICE, next_index)
    return sliced.drop("_place")
