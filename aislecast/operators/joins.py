"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aislecast.operators.measuring import (
    SAMPLES_PER_PORTION,
    Measured,
    checkpoint_and_measure,
    sample_for_skew,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key names using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup(
    rows: DataFrame, table: Measured, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys; ``how`` is left, inner, semi or anti.

    A table within the broadcast limit is broadcast. Otherwise, a fixed-size sample detects any
    hot keys, which are handled in a single salted join. ``rows`` is never materialized.
    """
    if table.fits_broadcast:
        return join_null_safe(rows, broadcast(table.rows), keys, how)

    sample_by_key = sample_for_skew(rows.select(*keys)).groupBy(*keys)
    n_salts = ceil(count("*") * 4 / SAMPLES_PER_PORTION)
    hot_keys = checkpoint_and_measure(
        sample_by_key.agg(n_salts.alias("_ways")).filter("_ways > 1")
    )
    if hot_keys.n_rows == 0:
        return join_null_safe(rows, table.rows.hint("merge"), keys, how)
    return salted_join(rows, table.rows, hot_keys.rows, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join ``rows`` to ``table``, spreading each hot key across ``_ways`` salt buckets.

    ``hot_keys`` is broadcast, so the caller must bound its size. The salt is a hash of the row's
    values, so it is deterministic across task retries.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return join_null_safe(df, broadcast(hot_keys), keys, "left")

    n_salts = coalesce("_ways", lit(1)).cast("long")
    hashable_cols = [f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype]
    salted = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(*hashable_cols), n_salts)
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    left = salted.drop("_ways")
    right = replicated.drop("_ways").hint("merge")
    return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")
