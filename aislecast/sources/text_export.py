r"""Lossless CSV export and import.

Commas and quotes use standard CSV quoting. Null is written as ``\N``, and backslashes, line breaks
and NUL characters are backslash-escaped. Each record therefore occupies one physical line, so
large exports are splittable and can be read in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split, when
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def write_text(
    rows: DataFrame, path: str, single_file: bool = False, order_by: Sequence[str] = ()
) -> None:
    """Write CSV to a new folder. ``order_by`` sorts rows across files, in file name order."""
    if single_file:
        rows = rows.repartition(1)
    if order_by:
        rows = (
            rows.sortWithinPartitions(*order_by)
            if single_file
            else rows.orderBy(*order_by)
        )
    _transform_string_columns(rows, _escape).write.options(**_CSV_OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a ``write_text`` export, failing on any record that does not match the schema."""
    df = spark.read.schema(schema).options(mode="FAILFAST", **_CSV_OPTIONS).csv(path)
    return _transform_string_columns(df, _unescape)


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: transform(col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on escaped backslashes first so they cannot form an escape with the next character.
    unescaped = array_join(F.transform(split(text, r"\\\\"), unescape_segment), "\\")
    return when(text.contains("\\"), unescaped).otherwise(text)
