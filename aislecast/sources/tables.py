"""Parquet I/O for the named tables in a data folder and for job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aislecast import schemas
from aislecast.errors import require_columns
from aislecast.sources.folders import Paths, as_path_list

# Schemas of the tables in a data folder. Each table is a file or folder named <name>.parquet.
TABLE_SCHEMAS = {
    "conversion_history": schemas.CONVERSION_FEATURES,
    "encoded_points": schemas.ENCODED_POINTS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
    "prediction_log": schemas.PREDICTION_LOG,
    "read_log_lines": schemas.LOG_LINES,
    "saved_models": schemas.MODELS,
    "saved_weights": schemas.WEIGHTS,
    "snapshot_docs": schemas.SNAPSHOT_DOCS,
    "tag_reads": schemas.TAG_READS,
    "tag_snapshots": schemas.SNAPSHOTS,
    "zone_history": schemas.ZONE_FEATURES,
}
_MAX_FILES_OPTION = "maxFilesPerTrigger"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(
    spark: SparkSession, paths: Paths, schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet paths into one DataFrame, without deduplicating."""
    paths = as_path_list(paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def read_input(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read Parquet job input, failing on missing required columns instead of returning nulls."""
    required_columns = [
        name
        for name in StructType.fromDDL(schema).names
        if name not in schemas.OPTIONAL_COLUMNS
    ]
    for path in as_path_list(paths):
        require_columns(spark.read.parquet(path).schema, required_columns, path)
    return read_parquet(spark, paths, schema)


def write_parquet(
    rows: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new path and return a DataFrame that reads them back.

    ``single_file`` repartitions the output to a single task, so use it only for small results.
    ``partition_by`` partitions the output by that column, which enables partition pruning.
    """
    (rows.repartition(1) if single_file else rows).write.parquet(
        path, partitionBy=partition_by
    )
    return read_parquet(rows.sparkSession, path, rows.schema)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune downstream operations."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        single_row_df(spark)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a file stream."""
    # Use a glob pattern so the path can be a single file; a plain path must be a folder.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is None:
        return reader.parquet(folder)
    stream_df = reader.option(_MAX_FILES_OPTION, files_per_batch).parquet(folder)
    return stream_df.withMetadata(
        stream_df.columns[0], {_MAX_FILES_OPTION: files_per_batch}
    )


def may_split_deliveries(stream_df: DataFrame) -> bool:
    """Return whether ``stream_parquet`` may split files delivered together across batches."""
    return any(_MAX_FILES_OPTION in field.metadata for field in stream_df.schema)
