"""One-hot encoding. Each distinct (``field``, ``value``) pair is a binary feature.

Values are strings, with numbers in plain decimal; null and the empty string are separate categories.
The vocabulary grows with the number of zones, so it is stored as a DataFrame, never as a dict.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count_if,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import IntegerType

from aislecast.errors import require_columns
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import Measured, checkpoint_and_measure
from aislecast.operators.ordering import SlicedWindow
from aislecast.schemas import CALENDAR_FIELDS
from aislecast.sources.tables import single_row_df

FEATURE_KEY = ("field", "value")

_MAX_LITERALS = 5000


def build_feature_array(fields: Sequence[str]) -> Column:
    """Return a row's features as an array of structs, one per field."""
    features = (
        f"struct('{name}' AS field, string(`{name}`) AS value)" for name in fields
    )
    return expr(f"array({', '.join(features)})")


def all_month_features() -> Column:
    """Return all twelve month features, so a model can score months absent from its training data."""
    return expr(
        "transform(sequence(1, 12), m -> struct('month' AS field, string(m) AS value))"
    )


def assign_feature_indices(
    features: Measured, fields: Sequence[str], partition_col: str, index_col: str
) -> DataFrame:
    """Index features from 0 per ``partition_col``: by field, then numeric or code point order, nulls last."""
    sort_keys = {
        "_field_no": array_position(lit(list(fields)), F.col("field")),
        "_is_null": F.col("value").isNull(),
        "_number": when(
            F.col("field").isin(*CALENDAR_FIELDS), F.col("value").try_cast("long")
        ),
    }
    window = SlicedWindow(
        features.rows.withColumns(sort_keys),
        partition_col,
        [*sort_keys, "value"],
        max_rows=features.n_rows,
    )
    return window.with_row_number(index_col).select(
        *features.rows.columns, (F.col(index_col) - 1).cast("int").alias(index_col)
    )


def measure_fields(features: DataFrame, fields: Sequence[str]) -> Measured:
    """Checkpoint a feature table and record the feature count per field in its statistics."""
    return checkpoint_and_measure(
        features, **{name: count_if(F.col("field") == name) for name in fields}
    )


def build_vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct features, with ``idx`` within the field and ``position`` in the vector."""
    features = df.select(*fields).distinct().select(inline(build_feature_array(fields)))
    if "month" in fields:
        features = features.union(
            single_row_df(df.sparkSession).select(inline(all_month_features()))
        )
    features = measure_fields(features.distinct(), fields)
    sizes = [features.statistics[name] for name in fields]
    offsets = lit([sum(sizes[:i]) for i in range(len(fields))])
    offset = map_from_arrays(lit(list(fields)), offsets)[F.col("field")]
    return assign_feature_indices(features, fields, "field", "idx").withColumn(
        "position", offset + F.col("idx")
    )


class FeatureLookup:
    """Looks up one ``column`` of a feature table, such as the weight, by a row's field values.

    With ``per_model``, the table holds several models and ``model`` is part of the lookup key.
    """

    def __init__(self, table: Measured, column: str, per_model: bool = False):
        self._table = table
        self._column = column
        self._by = ["model"] if per_model else []

    def attach(
        self, df: DataFrame, fields: Sequence[str]
    ) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` with helper columns, and one lookup expression per field (null if unmatched)."""
        require_columns(df.schema, fields, "the table of feature rows")
        lookup_cols = []
        dtypes = {col.name.lower(): col.dataType for col in df.schema}
        for i, field in enumerate(fields):
            dtype = dtypes[field.lower()]
            if (
                field in CALENDAR_FIELDS
                and dtype == IntegerType()
                and field in self._calendar
            ):
                lookup_cols.append(self._calendar[field])
                continue
            helper_col = f"_{self._column}_{i}"
            value = F.col("value").try_cast(dtype).alias(field)
            field_table = self._table.rows.filter(F.col("field") == field)
            field_table = field_table.select(
                *self._by, value, F.col(self._column).alias(helper_col)
            )
            df = lookup(df, self._table.narrowed_to(field_table), [*self._by, field])
            lookup_cols.append(F.col(helper_col))
        return df, lookup_cols

    @cached_property
    def _calendar(self) -> dict[str, Column]:
        """Calendar lookups inlined as literal arrays, if small enough, to avoid five joins."""
        table = self._table.rows
        model = F.col("model") if self._by else lit(0)
        calendar = table.filter(F.col("field").isin(*CALENDAR_FIELDS))
        entries = calendar.select(model, *FEATURE_KEY, self._column).take(
            _MAX_LITERALS + 1
        )
        if len(entries) > _MAX_LITERALS:
            return {}
        # Training accepts any table, so a column named like a calendar field may hold arbitrary values.
        excluded_fields = {
            row.field
            for row in entries
            if not re.fullmatch("[0-9]{1,4}", row.value or "")
        }
        literals = defaultdict(dict)
        for model_id, field, value, entry in entries:
            if field not in excluded_fields:
                literals[field][model_id, int(value)] = f"'{entry!r}'"

        model_ids = sorted({model_id for model_id, *_ in entries})
        model_index = array_position(lit(model_ids), model).cast("int") - 1
        dtype = table.schema[self._column].dataType.simpleString()
        lookups = {}
        for field, field_literals in literals.items():
            values = range(
                min(value for _, value in field_literals),
                max(value for _, value in field_literals) + 1,
            )
            grid = [
                [field_literals.get((model_id, value), "NULL") for value in values]
                for model_id in model_ids
            ]
            arrays = ", ".join(
                f"CAST(array({', '.join(row)}) AS array<{dtype}>)" for row in grid
            )
            model_array = get(expr(f"array({arrays})"), model_index)
            lookups[field] = get(model_array, F.col(field) - values.start)
        return lookups


def one_hot_encode(
    df: DataFrame, vocabulary: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add each row's sparse vector as its ``width`` and its nonzero ``positions`` in ascending order."""
    table = checkpoint_and_measure(vocabulary)
    encoded, positions = FeatureLookup(table, "position").attach(df, fields)
    return encoded.select(
        *df.columns,
        lit(table.n_rows).alias("width"),
        array(positions).alias("positions"),
    )


def find_unseen_features(
    df: DataFrame, vocabulary: Measured, fields: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per out-of-vocabulary feature of each input row, along with ``keep_cols``."""
    encoded, positions = FeatureLookup(vocabulary, "position").attach(df, fields)
    unmatched = encoded.filter(
        reduce(or_, [position.isNull() for position in positions])
    )
    is_missing = array([position.isNull() for position in positions])
    unseen_features = F.filter(build_feature_array(fields), lambda _, i: is_missing[i])
    return unmatched.select(*keep_cols, inline(unseen_features))
