"""Inactivity alerts for unsold items, which may indicate lost or misplaced stock."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, pmod, struct

from aislecast.functions.dates import store_epoch_micros
from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import Transaction
from aislecast.operators.items import FEED_ORDER, with_sold_flag
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.operators.ordering import sort_aggregate
from aislecast.streaming.base import StreamJob
from aislecast.streaming.clock import advance_clock

_READ_STRUCT = "struct<ts: timestamp_ntz, read_id: bigint, zone: string, sold: int>"


class SilentItemMonitor(StreamJob):
    """Maintains an alert for each non-sale read followed by a gap longer than ``timeout``.

    A gap lasts until the item's next read, or otherwise until the feed's maximum event time. Reads
    are bucketed into periods as long as the timeout. A longer gap cannot fit within one period, so
    only an item's first timestamp and last read are stored per period, regardless of read volume.
    A late read is merged into its period, which updates or retracts the adjacent alerts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(days=14)
    ):
        super().__init__(spark, folder)
        self._limit = timeout // timedelta(microseconds=1)
        self._periods = KeyedTable(
            self.ledger,
            "periods",
            "serial string, period bigint",
            f"first_ts timestamp_ntz, last {_READ_STRUCT}",
        )
        # Also holds pending alerts: reads that will time out unless the item is read again.
        self._alerts = KeyedTable(
            self.ledger,
            "alerts",
            "period bigint, serial string",
            f"last {_READ_STRUCT}, seen_again timestamp_ntz, is_silent boolean",
            is_live="is_silent OR (seen_again IS NULL AND last.sold = 0)",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_sold_flag(stream_df)
            .withColumn("micros", store_epoch_micros("ts"))
            .select(
                "serial",
                (col("micros") - pmod("micros", lit(self._limit))).alias("period"),
                col("ts").alias("first_ts"),
                struct(*FEED_ORDER, "zone", "sold").alias("last"),
            )
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        batch_periods = checkpoint_and_measure(
            _merge_periods(batch_df), clock=F.max(store_epoch_micros("last.ts"))
        )
        if batch_periods.n_rows == 0:
            return
        previous_clock, current_clock = advance_clock(
            self.ledger, txn, batch_periods.statistics["clock"]
        )
        periods_df = batch_periods.rows
        if previous_clock is not None:
            # Items with no new reads can also time out when the clock advances.
            # Alerts are sorted by period, so data skipping limits the scan to those that are due.
            is_due = col("period").between(
                previous_clock - 2 * self._limit, current_clock - self._limit
            )
            due_df = self._alerts.every_version().filter(
                is_due & (col("last.sold") == 0)
            )
            timed_out_df = due_df.filter(
                self._deadline().between(previous_clock, current_clock - 1)
            )
            affected_serials = checkpoint_and_measure(
                periods_df.select("serial")
                .union(timed_out_df.select("serial"))
                .distinct()
            )
            periods_df = _merge_periods(
                periods_df.unionByName(
                    self._periods.rows_of(affected_serials, ["serial"])
                )
            )
        periods_df = self._periods.upsert(txn, periods_df)

        next_read_ts = lead("first_ts").over(
            Window.partitionBy("serial").orderBy("period")
        )
        gap_end = coalesce(store_epoch_micros("seen_again"), lit(current_clock))
        is_silent = (col("last.sold") == 0) & (gap_end > self._deadline())
        alerts_df = periods_df.withColumn("seen_again", next_read_ts).withColumn(
            "is_silent", is_silent
        )
        self._alerts.upsert(txn, alerts_df.drop("first_ts"))

    def result(self) -> DataFrame:
        triggered_df = self._alerts.read().filter("is_silent")
        return triggered_df.selectExpr(
            "last.read_id",
            "serial",
            "last.zone",
            "last.ts AS silent_from",
            "seen_again",
        )

    def _deadline(self) -> Column:
        return store_epoch_micros("last.ts") + self._limit


def _merge_periods(periods_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("first_ts").alias("first_ts"), F.max("last").alias("last")
    return sort_aggregate(periods_df, ["serial", "period"], *agg_exprs)
