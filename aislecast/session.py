"""SparkSession setup and the configurable size thresholds used to select execution plans."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.aislecast.broadcastBytes"
TASK_ROWS_KEY = "spark.aislecast.taskRows"


def build_session() -> SparkSession:
    """Build the CLI's SparkSession, with automatic cleanup of unreferenced checkpoints."""
    return (
        SparkSession.builder.appName("aislecast")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of one model's weight or moment rows allowed in a single task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "2000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Scale the task count with the row count, capped at the number of shuffle partitions.

    Intended for workloads with high task startup overhead.
    """
    return min(get_shuffle_partitions(spark), n_rows // rows_per_task + 1)


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
