"""Measure table size and skew, so that query plans can be chosen from runtime statistics."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from aislecast.session import get_broadcast_limit, get_shuffle_partitions
from aislecast.sources.folders import get_shared_folder

# Sampled rows per portion. A portion is a target-sized partition: the rows one task should get.
SAMPLES_PER_PORTION = 16
_MIN_PORTIONS = 64
_MAX_PORTIONS = 8192


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to rescan, with upper bounds on its size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    statistics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def narrowed_to(self, subset: DataFrame) -> "Measured":
        """Return size bounds for a subset of this table's rows and columns.

        The subset is measured only if the full table is too large to broadcast.
        """
        return (
            replace(self, rows=subset)
            if self.fits_broadcast
            else checkpoint_and_measure(subset)
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(rows: DataFrame, **statistics: Column) -> Measured:
    """Checkpoint ``rows``, then compute the size and any extra aggregates from the checkpoint."""
    return measure_stored(checkpoint(rows), **statistics)


def measure_stored(df: DataFrame, **statistics: Column) -> Measured:
    """Like ``checkpoint_and_measure``, for a file-backed DataFrame that needs no checkpoint."""
    summary = df.agg(
        count("*").alias("n_rows"),
        F.expr(f"coalesce(sum({_size_expression(df.schema)}), 0) AS n_bytes"),
        *[expr.alias(name) for name, expr in statistics.items()],
    )
    metrics = summary.first().asDict()
    return Measured(df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Draw a bounded sample with about ``SAMPLES_PER_PORTION`` rows per target partition.

    The sample only determines how hot keys are distributed across tasks; it never affects results.
    """
    n_partitions = min(
        max(2 * get_shuffle_partitions(rows.sparkSession), _MIN_PORTIONS), _MAX_PORTIONS
    )
    sample_size = n_partitions * SAMPLES_PER_PORTION
    return rows.sample(sample_size / max(rows.count(), sample_size), seed=0).limit(
        2 * sample_size
    )


def _size_expression(schema: StructType, prefix: str = "") -> str:
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_size_expression(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
            terms.append(f"coalesce(octet_length(cast({name} AS string)), 0)")
    return " + ".join(terms)
