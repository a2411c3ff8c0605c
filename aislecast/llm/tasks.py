"""Helpers for running Python functions on executors over Arrow batches, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Limit the number of rows held as Python objects at once.
_INPUT_BATCH_SIZE = 256
_OUTPUT_BATCH_SIZE = 4096


def apply_text_udf(
    func: Callable[..., tuple], schema: str, text_col: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each row's UTF-8 text bytes and ``extra_cols``, returning a struct column.

    Null text is passed as empty bytes.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array([func(*row) for row in rows], arrow_type)
            for rows in _iter_row_batches(columns)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    return udf(
        coalesce(col(text_col).cast("string"), lit("")).cast("binary"), *extra_cols
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order, producing any number of output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in batches
            for chunk in _iter_row_batches(batch.columns)
            for row in chunk
        )
        outputs = iter(func(inputs))
        while chunk := list(islice(outputs, _OUTPUT_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(process_partition, spark_schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _iter_row_batches(columns) -> Iterator[Iterator[tuple]]:
    for start in range(0, len(columns[0]), _INPUT_BATCH_SIZE):
        yield zip(
            *(column.slice(start, _INPUT_BATCH_SIZE).to_pylist() for column in columns)
        )
