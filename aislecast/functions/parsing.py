"""Strict string parsing expressions. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    regexp_replace,
    try_make_timestamp_ntz,
    when,
)

SOLD_STATUS = "Sold"

# Accepted timestamp and date formats. Two-digit years are interpreted as 20yy.
_LOG_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d?(?::\d\d?)?)\z"
_REQUEST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_DATE_PART_PATTERN = r"\A(?!0+\z)\d{1,4}\z"


def sold_flag(status: Column) -> Column:
    """Return 1 if the status exactly matches ``SOLD_STATUS``, otherwise 0 (including for null)."""
    return status.eqNullSafe(SOLD_STATUS).cast("int")


def parse_log_timestamp(text: Column) -> Column:
    """Parse ``month/day/yy hour:minute[:second]`` as a store-local timestamp."""
    return _regexp_replace_or_null(
        text, _LOG_TIMESTAMP_PATTERN, "20$3-$1-$2 $4"
    ).try_cast("timestamp_ntz")


def parse_request_date(text: Column) -> Column:
    """Parse a date in ``day/month/yy`` format."""
    return _regexp_replace_or_null(text, _REQUEST_DATE_PATTERN, "20$3-$2-$1").try_cast(
        "date"
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from three strings, each a positive integer of one to four digits."""
    parts = [
        when(part.rlike(_DATE_PART_PATTERN), part.try_cast("int"))
        for part in (year, month, day)
    ]
    return try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0)).cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an explicit offset or ``Z``."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it.

    The optimizer inlines a projected expression into each filter that it pushes down, which makes
    parsing several times more expensive. It cannot push a filter through a generator.
    """
    return explode(array(value))


def _regexp_replace_or_null(text: Column, pattern: str, replacement: str) -> Column:
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
