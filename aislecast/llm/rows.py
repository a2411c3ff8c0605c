"""Helpers for building document keys and joining operator results back to documents."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

DOC_KEY = ["id", "tag"]
NULL_ID_SENTINEL = 2**63 - 1


def row_key(*extra_key_cols: Column) -> list[Column]:
    """Build a sortable, non-null ``(id, tag)`` document key that handles null or duplicate IDs."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(doc_id.isNull(), text_or_empty(), *extra_key_cols).alias("tag"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text, to avoid conflicts with other columns."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in field_names}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_output: Callable[[Column], Column],
    extra_key_cols: Sequence[Column] = (),
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of ``build_output(result)`` as columns.

    ``results`` must have at most one row per key. ``build_output`` receives the matching row as a
    struct, or null if there is no match.
    """
    temp_col = _temp_column_name()
    result_structs = results.select(*DOC_KEY, struct("*").alias(temp_col))
    joined, key_cols = _join_by_key(docs, result_structs, "left", extra_key_cols)
    return with_struct_fields(joined, build_output(col(temp_col))).drop(
        temp_col, *key_cols
    )


def semi_join_keys(
    docs: DataFrame,
    keys: DataFrame,
    extra_key_cols: Sequence[Column] = (),
    once: bool = False,
) -> DataFrame:
    """Return documents whose key is in ``keys``, unchanged. If ``once``, deduplicate by key."""
    joined, key_cols = _join_by_key(docs, keys.select(*DOC_KEY), "semi", extra_key_cols)
    return (joined.dropDuplicates(key_cols) if once else joined).drop(*key_cols)


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose key is not in ``keys``, unchanged."""
    joined, key_cols = _join_by_key(docs, keys.select(*DOC_KEY), "anti", ())
    return joined.drop(*key_cols)


def hash_sample(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Deterministically sample about ``size`` rows (all if fewer), regardless of partitioning."""
    return df.filter(pmod(xxhash64(*hash_cols), lit(max(df.count(), 1))) < size)


def _join_by_key(
    docs: DataFrame, right_df: DataFrame, how: str, extra_key_cols: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    key_cols = [_temp_column_name() for _ in DOC_KEY]
    keyed_docs = docs.withColumns(dict(zip(key_cols, row_key(*extra_key_cols))))
    return (
        keyed_docs.join(
            right_df.withColumnsRenamed(dict(zip(DOC_KEY, key_cols))), key_cols, how
        ),
        key_cols,
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:16]}"
