"""Running totals for dashboards: reader traffic and prediction errors.

Late data is always accepted, so there is no watermark and Spark's state store retains every key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    current_timestamp,
    date_sub,
    explode,
    lit,
    sequence,
    sqrt,
    window,
)

from aislecast.functions.dates import calendar_date
from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import Transaction
from aislecast.operators.evaluation import compute_valid_errors
from aislecast.operators.items import with_sold_flag
from aislecast.streaming.base import StreamJob


class HourlyZoneReads(StreamJob):
    """Counts reads and sale reads per hour and zone, counting each ``read_id`` once."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = KeyedTable(
            self.ledger,
            "hourly_reads",
            keys="hour_start timestamp_ntz, zone string",
            values="n_reads bigint, n_sold_reads bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # dropDuplicates would shuffle all duplicates to one task, causing skew. An aggregation
        # combines them map-side. A read is new if it has appeared only in this micro-batch.
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        timestamped_df = with_sold_flag(stream_df).withColumn(
            "batch_time", current_timestamp()
        )
        # Shuffle data compresses far better when sorted by zone and time. Streams do not support
        # an explicit sort, but a string aggregate forces a sort-based aggregation on the keys.
        force_sort_agg = F.min(lit("")).alias("in_key_order")
        reads_df = timestamped_df.groupBy("zone", "sold", "ts", "read_id").agg(
            is_new, force_sort_agg
        )
        return reads_df.filter("is_new")

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        hour_start = window("ts", "1 hour")["start"].alias("hour_start")
        deltas_df = batch_df.groupBy(hour_start, "zone").agg(
            count("*").alias("n_reads"), F.sum("sold").alias("n_sold_reads")
        )
        self._counts.add(txn, deltas_df)

    def result(self) -> DataFrame:
        return self._counts.read()


class ErrorMonitor(StreamJob):
    """Computes MAE and RMSE per zone over windows of ``days`` days that slide by one day.

    The state holds sums per day and zone. Only those sums are exploded into windows, whereas
    a native sliding window would duplicate every input row.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._days = days
        self._sums = KeyedTable(
            self.ledger,
            "daily_errors",
            keys="day date, zone string",
            values="n bigint, absolute_sum double, squared_sum double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_errors = compute_valid_errors(stream_df).groupBy(
            calendar_date().alias("day"), "zone"
        )
        return grouped_errors.agg(
            count("*").alias("n"),
            F.sum("absolute_error").alias("absolute_sum"),
            F.sum("squared_error").alias("squared_sum"),
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        self._sums.upsert(txn, batch_df)

    def result(self) -> DataFrame:
        window_starts = sequence(date_sub("day", self._days - 1), "day")
        windowed_df = self._sums.read().withColumn(
            "window_start", explode(window_starts)
        )
        return windowed_df.groupBy("window_start", "zone").agg(
            F.sum("n").alias("n_rows"),
            (F.sum("absolute_sum") / F.sum("n")).alias("mae"),
            sqrt(F.sum("squared_sum") / F.sum("n")).alias("rmse"),
        )
