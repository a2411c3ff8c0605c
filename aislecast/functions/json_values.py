"""Strict accessors for JSON values stored as Spark variants, with no type coercion."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, schema_of_variant, substring_index, when


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(variant_type.isin("object", "array", "string", "boolean"), variant_type)
        .when(variant_type == "void", "null")
        .when(value.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_int(value: Column) -> Column:
    """Return the value of a JSON integer that fits in 32 bits, or null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))
