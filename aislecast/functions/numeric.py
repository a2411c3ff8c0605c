"""Expressions on doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), col(column))


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the zero-based bin of a value in ``[low, high]``. The last bin includes ``high``."""
    if low == high:
        return lit(0)
    return least(floor(n_bins * (value - low) / (high - low)), lit(n_bins - 1)).cast(
        "int"
    )
