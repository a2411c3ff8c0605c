"""Read text log files. Large files are split into blocks and read in parallel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.operators.ordering import sort_aggregate
from aislecast.operators.read_logs import (
    READ_COLUMNS,
    STANDARD_LAYOUT,
    LogLayout,
    as_rejects,
    line_digest,
    parse_log_lines,
)
from aislecast.session import preferred_settings
from aislecast.sources.folders import Paths, as_path_list, create_scratch_folder
from aislecast.sources.tables import write_parquet

_BLOCK_KEYS = ("file_id", "block_start")
# Each task writes two files concurrently. Without a spare writer, Spark falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def scan_log_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read log lines from files, folders or glob patterns, as input for ``TextLogs``."""
    return _with_block_metadata(
        spark.read.text(as_path_list(paths), recursiveFileLookup=True)
    )


def stream_log_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log files from a folder. Each micro-batch contains complete files."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_block_metadata(reader.text(folder))


class TextLogs:
    """Splits log lines into reads and rejects using ``ReadLogs`` rules; ``file_id`` is the path.

    The text is scanned and parsed once into a narrow table in ``folder`` (a scratch folder by
    default). The raw text of a valid line is stored only as a SHA-256 digest, for header matching.
    A task reads a block in order, so row IDs are consecutive within it. Per-block statistics then
    give each file's header and each block's line offset. The table is partitioned by parse status,
    so queries for reads and rejects each scan only one partition.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        layout: LogLayout = STANDARD_LAYOUT,
        folder: str | None = None,
    ):
        parsed_df = parse_log_lines(
            lines_df.withColumn("row_id", monotonically_increasing_id()), layout
        )
        is_bad = col("reason").isNotNull()
        bad_line = when(is_bad, col("line"))
        narrow_df = parsed_df.withColumns(
            {"digest": line_digest(), "line": bad_line, "is_bad": is_bad}
        )
        folder = folder or create_scratch_folder(lines_df.sparkSession)
        with preferred_settings(lines_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            self._lines = write_parquet(
                narrow_df, f"{folder}/lines", partition_by="is_bad"
            )
        first_line = min_by(struct("digest", "is_bad"), "row_id").alias("opening")
        agg_exprs = (
            count("*").alias("n_lines"),
            F.max("row_id").alias("last_id"),
            first_line,
        )
        self._blocks = checkpoint_and_measure(
            sort_aggregate(self._lines, _BLOCK_KEYS, *agg_exprs)
        )

    def reads(self) -> DataFrame:
        """Return the parsed reads, including duplicates."""
        return self._without_headers(~col("is_bad")).select(*READ_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return malformed non-header lines with their file, line number and rejection reason."""
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_id").orderBy("block_start")
        )
        offsets_df = self._blocks.rows.select(
            *_BLOCK_KEYS, (cumulative_lines - col("last_id")).alias("shift")
        )
        rejected_df = self._without_headers(col("is_bad"))
        joined_df = lookup(
            rejected_df, self._blocks.narrowed_to(offsets_df), _BLOCK_KEYS
        )
        return as_rejects(joined_df.withColumn("line_no", col("row_id") + col("shift")))

    def _without_headers(self, predicate: Column) -> DataFrame:
        headers = self._blocks.rows.filter(col("block_start") == 0).select(
            "file_id", "opening.*"
        )
        headers = self._blocks.narrowed_to(headers.filter(predicate))
        return lookup(
            self._lines.filter(predicate), headers, ["file_id", "digest"], "anti"
        )


def _with_block_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
