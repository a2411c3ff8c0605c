"""Per-row prediction errors. Undefined errors are null, so averages ignore them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, try_divide


def residual(actual: Column, predicted: Column) -> Column:
    """Return the residual, which is positive when the model underpredicts."""
    return actual - predicted


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the squared error, the loss that the models minimize."""
    return F.pow(predicted - actual, 2)


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error in label units."""
    return F.abs(predicted - actual)


def squared_log_error(actual: Column, predicted: Column) -> Column:
    """Return the squared error of ln(1 + value); null unless both values exceed -1."""
    return squared_error(log1p(actual), log1p(predicted))


def error_vs_actual(actual: Column, predicted: Column) -> Column:
    """Return the absolute error relative to ``actual``, or null if ``actual`` is 0."""
    return F.abs(1 - try_divide(predicted, actual))


def error_vs_predicted(actual: Column, predicted: Column) -> Column:
    """Return the absolute error relative to ``predicted``, or null if ``predicted`` is 0."""
    return F.abs(1 - try_divide(actual, predicted))
