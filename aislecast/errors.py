"""Input validation errors and checks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class BadInputError(ValueError):
    """Raised for unusable input, or in strict mode instead of quarantining invalid records."""


def raise_if_not_empty(invalid_df: DataFrame, description: str) -> None:
    """Raise ``BadInputError`` with a sample row if ``invalid_df`` is not empty."""
    sample_row = invalid_df.first()
    if sample_row is not None:
        raise BadInputError(f"{description}, for example {sample_row.asDict()}")


def require_columns(
    schema: StructType, columns: Iterable[str], description: str
) -> None:
    """Raise ``BadInputError`` if any column is missing. Case-insensitive, as in Spark."""
    available_columns = {name.lower() for name in schema.names}
    if missing := [name for name in columns if name.lower() not in available_columns]:
        raise BadInputError(
            f"{description} lacks the columns {missing}; it has {schema.names}"
        )
