"""Shared helpers for multi-stage jobs: materialized intermediate tables and skew-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from aislecast.operators.joins import join_null_safe, salted_join
from aislecast.session import preferred_settings, get_shuffle_partitions
from aislecast.sources.folders import create_scratch_folder, temporary_folder
from aislecast.sources.tables import write_parquet

Materializer = Callable[[DataFrame], DataFrame]

_PORTIONS_PER_TASK = 4
_MIN_PORTION = 128
# Shuffle files are no longer needed once the table is written, so let Spark clean them up.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, so they survive executor loss, and read them back."""
    return _write_stage(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark) as folder:
        yield lambda rows: _write_stage(rows, f"{folder}/{next(table_ids)}")


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    n_rows: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized table whose ``n_rows`` column holds the row count per key.

    Hot keys, those exceeding the target bucket size, are salted. The broadcast size is bounded
    because there are fewer hot keys than buckets and keys have a fixed width.
    """
    total_rows, max_key_rows = table.agg(F.sum(n_rows), F.max(n_rows)).fillna(0).first()
    n_buckets = _PORTIONS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucket_size = max(total_rows / n_buckets, _MIN_PORTION)
    if max_key_rows <= bucket_size:
        return join_null_safe(rows, table, keys, how)
    n_salts = ceil(col(n_rows) / bucket_size).alias("_ways")
    hot_keys = table.filter(col(n_rows) > int(bucket_size)).select(*keys, n_salts)
    return salted_join(rows, table, hot_keys, keys, how)


def _write_stage(rows: DataFrame, path: str) -> DataFrame:
    with preferred_settings(rows.sparkSession, _FREE_SHUFFLES):
        return write_parquet(rows, path)
