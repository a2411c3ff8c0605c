"""Ingest log files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from aislecast.functions.dates import store_local_date
from aislecast.incremental.ledger import Transaction
from aislecast.operators.read_logs import STANDARD_LAYOUT, LogLayout
from aislecast.sources.folders import temporary_folder
from aislecast.sources.log_files import TextLogs
from aislecast.streaming.base import StreamJob

_READS_SCHEMA = (
    "file_id string, serial string, ts timestamp_ntz, sold int, zone string, item_group string, "
    "brand string, department string"
)
_QUARANTINE_SCHEMA = (
    "file_id string, line_no bigint, line string, n_fields int, reason string"
)


class LogIngest(StreamJob):
    """Appends reads from ``stream_log_files`` to a table and quarantines malformed lines.

    Files must be moved into the folder complete, because the first line is treated as the header.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: LogLayout = STANDARD_LAYOUT
    ):
        super().__init__(spark, folder)
        self._layout = layout

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        with temporary_folder(batch_df.sparkSession) as folder:
            logs = TextLogs(batch_df, self._layout, folder)
            txn.append("reads", logs.reads())
            txn.append("quarantine", logs.rejects())

    def reads(self) -> DataFrame:
        """Return the parsed reads ingested so far."""
        return self.ledger.read("reads", _READS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file, line number and rejection reason."""
        return self.ledger.read("quarantine", _QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        """Count lines and sale reads per file and day. Quarantined lines have a null day."""
        reads_df = self.reads().select(
            "file_id", store_local_date("ts").alias("day"), "sold"
        )
        lines_df = reads_df.union(self.quarantine().selectExpr("file_id", "NULL", "0"))
        return lines_df.groupBy("file_id", "day").agg(
            count("*").alias("n_lines"), F.sum("sold").alias("n_sold_reads")
        )
