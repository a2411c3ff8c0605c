"""Publish each day's conversion rates once, shortly after the day closes, with bounded state.

A day's exact rates keep changing as long as its items are read. This job publishes provisional
rates from the data available when the day closed:

- The clock follows the maximum ``received_at``. A day closes ``grace`` after midnight.
- The clock jumps more than ``max_leap_days`` only if the bulk of a batch does, as after an outage.
  Outlier reads timestamped further ahead are quarantined and do not advance the clock.
- Reads that arrive after their day has closed are quarantined and do not affect the rates.
- An unsold item is assumed present until ``memory_days`` after its latest read. Its state then
  expires, and a later read starts a new session.
- An item is attributed to the first zone of its session and to its latest product group.
- An item is sold on a day whose last read is a sale. Repeated sale reads are not counted again.

If the feed is delivered in arrival order, batching and restarts do not change the result.
Files that cover the same hours must therefore be processed in one micro-batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from aislecast import schemas
from aislecast.functions.dates import store_local_date
from aislecast.incremental.conversion_table import RATES_SCHEMA
from aislecast.incremental.ledger import Transaction
from aislecast.operators.conversion import compute_conversion_rates
from aislecast.operators.items import FEED_ORDER, first_last_structs, with_sold_flag
from aislecast.operators.measuring import checkpoint
from aislecast.operators.ordering import sort_aggregate
from aislecast.streaming.base import StreamJob
from aislecast.streaming.clock import advance_clock, read_clock

# Margin by which reads after a long gap must outnumber those near the clock for it to jump.
_MIN_READS_FOR_CLOCK_JUMP = 100
# A visit holds an item's first and last read on one day.
_VISITS_SCHEMA = (
    "serial string, day date, first struct<ts: timestamp_ntz, read_id: bigint, zone: string>, "
    "last struct<ts: timestamp_ntz, read_id: bigint, item_group: string, sold: int>"
)


class DailyClose(StreamJob):
    """Appends each day's rates when the day closes, keeping state only for unexpired items."""

    needs_whole_deliveries = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace: timedelta = timedelta(hours=2),
        memory_days: int = 14,
        max_leap_days: int = 60,
    ):
        super().__init__(spark, folder)
        self._grace = grace
        self._memory_days = memory_days
        self._max_leap_days = max_leap_days

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        closed_on_arrival = date_sub(
            store_local_date(col("received_at") - self._grace), 1
        )
        closed_epoch_day = unix_date(closed_on_arrival)
        counts_by_day = dict(
            batch_df.groupBy(closed_epoch_day.alias("day")).count().dropna().collect()
        )
        if not counts_by_day:
            return
        max_valid_day = self._latest_credible(counts_by_day, read_clock(self.ledger))
        if max_valid_day < max(counts_by_day):
            txn.append(
                "misdated_reads", batch_df.filter(closed_epoch_day > max_valid_day)
            )
            batch_df = batch_df.filter(closed_epoch_day <= max_valid_day)
        previous_clock, current_clock = advance_clock(self.ledger, txn, max_valid_day)
        published_through, closed_through = (
            date_from_unix_date(lit(day).cast("int"))
            for day in (previous_clock, current_clock)
        )

        is_late = store_local_date("ts") <= greatest(
            closed_on_arrival, published_through
        )
        txn.append("late_reads", batch_df.filter(is_late))
        first_read, last_read = first_last_structs(FEED_ORDER, ["item_group"])
        new_visits_df = with_sold_flag(batch_df.filter(~is_late)).select(
            "serial",
            store_local_date("ts").alias("day"),
            first_read.alias("first"),
            last_read.alias("last"),
        )
        if current_clock == previous_clock:
            txn.append("visits", _merge_visits(new_visits_df))
        else:
            self._close(
                txn,
                _merge_visits(new_visits_df.unionByName(self.visits())),
                published_through,
                closed_through,
            )

    def result(self) -> DataFrame:
        """Return the published rates for each day, zone and product group with a sale."""
        return self.ledger.read("rates", RATES_SCHEMA)

    def late_reads(self) -> DataFrame:
        """Return the reads that arrived after their day had closed."""
        return self.ledger.read("late_reads", schemas.TAG_READS)

    def misdated_reads(self) -> DataFrame:
        """Return the reads whose arrival time was implausibly far in the future."""
        return self.ledger.read("misdated_reads", schemas.TAG_READS)

    def visits(self) -> DataFrame:
        """Return the state: visits on open days and each unexpired item's latest closed visit."""
        return self.ledger.read("visits", _VISITS_SCHEMA)

    def _latest_credible(self, counts_by_day: dict[int, int], clock: int | None) -> int:
        """Return the last day of the clock's cluster of days, or of a higher-scoring later one."""
        clusters: list[list[int]] = []
        for day in sorted({*counts_by_day, clock} - {None}):
            if not clusters or day - clusters[-1][-1] > self._max_leap_days:
                clusters.append([])
            clusters[-1].append(day)

        def score_cluster(cluster: list[int]) -> int:
            return sum(
                counts_by_day.get(day, 0) for day in cluster
            ) + _MIN_READS_FOR_CLOCK_JUMP * (clock in cluster)

        return max(
            (cluster for cluster in clusters if clock is None or cluster[-1] >= clock),
            key=score_cluster,
        )[-1]

    def _close(
        self,
        txn: Transaction,
        visits_df: DataFrame,
        published_through: Column,
        closed_through: Column,
    ) -> None:
        """Publish the days in ``(published_through, closed_through]`` and evict obsolete state."""
        sessionized_df = checkpoint(self._linked(visits_df))
        day = col("day")
        is_sale = col("last.sold") == 1
        retained_until = date_add(day, self._memory_days)
        present_until = least(date_sub("next_day", 1), retained_until)

        spans_df = sessionized_df.filter(
            (day <= closed_through) & ~(is_sale & col("was_sold"))
        ).select(
            "life.zone",
            "last.item_group",
            greatest(day, date_add(published_through, 1)).alias("first_day"),
            when(is_sale, day)
            .otherwise(least(present_until, closed_through))
            .alias("last_day"),
            lit(1).alias("n_present"),
            col("last.sold").alias("n_sold"),
        )
        txn.append(
            "rates", compute_conversion_rates(spans_df.filter("first_day <= last_day"))
        )

        # Retain the latest closed visit even if the next one has arrived, as that depends on it.
        is_latest = col("next_day").isNull() | (col("next_day") > closed_through)
        first_read = (
            when(day <= closed_through, col("life"))
            .otherwise(col("first"))
            .alias("first")
        )
        retained_df = sessionized_df.filter(
            is_latest & (retained_until > closed_through)
        )
        txn.replace("visits", retained_df.select("serial", "day", first_read, "last"))

    def _linked(self, visits_df: DataFrame) -> DataFrame:
        """Sessionize visits, adding the session's first read, next visit day and prior sold flag."""
        item_window = Window.partitionBy("serial").orderBy("day")
        gap_days = datediff("day", lag("day").over(item_window))
        is_same_session = coalesce(gap_days <= self._memory_days, lit(False))
        annotated_df = visits_df.withColumns(
            {
                "start": when(~is_same_session, col("first")),
                "was_sold": is_same_session & (lag("last.sold").over(item_window) == 1),
                "next_day": lead("day").over(item_window),
            }
        )
        return annotated_df.withColumn("life", F.max("start").over(item_window)).drop(
            "start"
        )


def _merge_visits(visits_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("first").alias("first"), F.max("last").alias("last")
    return sort_aggregate(visits_df, ["serial", "day"], *agg_exprs)
