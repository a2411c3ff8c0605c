"""Daily totals over date spans, without exploding each span into one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)


def aggregate_spans_to_runs(
    spans: DataFrame,
    keys: Sequence[str],
    daily_cols: Sequence[str],
    last_day_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate spans from ``first_day`` to ``last_day`` into runs of days with constant totals.

    A span contributes ``daily_cols`` to each of its days and ``last_day_cols`` to its last day
    only. Each span becomes a start delta and an end delta, regardless of its length. Deltas are
    summed per key and day before the running total, so a window partition has at most one row
    per calendar day. Runs have the same columns as the spans and do not overlap within a key.
    """
    start_delta = struct(
        col("first_day").alias("day"),
        *daily_cols,
        *[lit(0).alias(name) for name in last_day_cols],
    )
    end_delta = struct(
        date_add("last_day", 1).alias("day"),
        *[(-col(name)).alias(name) for name in daily_cols],
        *last_day_cols,
    )
    deltas = (
        spans.select(*keys, inline(array(start_delta, end_delta)))
        .groupBy(*keys, "day")
        .agg(*[F.sum(name).alias(name) for name in (*daily_cols, *last_day_cols)])
    )
    window = Window.partitionBy(*keys).orderBy("day")
    runs = deltas.select(
        *keys,
        col("day").alias("first_day"),
        date_sub(lead("day").over(window), 1).alias("last_day"),
        *[F.sum(name).over(window).alias(name) for name in daily_cols],
        *[lead(name).over(window).alias(name) for name in last_day_cols],
    )
    return runs.filter(
        " OR ".join(f"{name} <> 0" for name in (*daily_cols, *last_day_cols))
    )


def compute_daily_totals(
    spans: DataFrame,
    keys: Sequence[str],
    daily_cols: Sequence[str],
    last_day_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode the nonzero runs from ``aggregate_spans_to_runs`` into one row per ``day`` and key."""
    days = aggregate_spans_to_runs(spans, keys, daily_cols, last_day_cols).withColumn(
        "day", explode(sequence("first_day", "last_day"))
    )
    is_last_day = col("day") == col("last_day")
    return days.select(
        "day",
        *keys,
        *daily_cols,
        *[
            when(is_last_day, col(name)).otherwise(0).alias(name)
            for name in last_day_cols
        ],
    )
