"""Base class for streaming jobs, providing exactly-once updates to a versioned table store."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislecast.errors import BadInputError
from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.session import preferred_settings
from aislecast.sources.tables import may_split_deliveries

# State may exceed the heap, so store it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Commits each micro-batch as one transaction.

    After a restart, Spark replays the last micro-batch with the same batch ID and rows. A committed
    batch is skipped and an uncommitted one has no visible effects, so no input is lost or counted
    twice. To resume, recreate the job with the same folder.
    """

    output_mode = "append"
    # Whether each micro-batch must include all pending files, so a delivery is never split.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = VersionedTableStore(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Columns and rows dropped here are never loaded."""
        return stream_df

    @abstractmethod
    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Write the changes for one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result from the data committed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        if self.needs_whole_deliveries and may_split_deliveries(stream_df):
            raise BadInputError(
                "this job needs whole deliveries, so it takes no --files-per-batch"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.ledger.folder}/_progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        with preferred_settings(self.ledger.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        txn_name = f"batch-{batch_id}"
        if self.ledger.has(txn_name):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.ledger.step(txn_name) as txn:
            self.update(txn, batch_df)
