"""Date and time expressions, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat_ws,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    lpad,
    make_date,
    sequence,
    timestamp_micros,
    to_date,
    unix_seconds,
    weekday,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_SECONDS_PER_DAY = 86_400


def calendar_features(date_col: Column | str) -> list[Column]:
    """Return the five calendar features of a date. Days 1-7 are week 1; Monday is weekday 0."""
    day_of_month = dayofmonth(date_col)
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        ceil(day_of_month / 7).cast("int").alias("week_of_month"),
        day_of_month.alias("day_of_month"),
        weekday(date_col).alias("day_of_week"),
    ]


def calendar_date() -> Column:
    """Build a date from the calendar feature columns."""
    return make_date("year", "month", "day_of_month")


def year_month_number() -> Column:
    """Encode year and month as an integer that sorts chronologically, such as 201601."""
    return col("year") * 100 + col("month")


def period_key(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format year and month as a string, such as ``2016-01``."""
    return concat_ws("-", lpad(year, 4, "0"), lpad(month, 2, "0"))


def month_day_key() -> Column:
    """Format month and day as a report key, such as ``1 - 5``."""
    return concat_ws(" - ", "month", "day_of_month")


def store_local_date(ts: Column | str) -> Column:
    """Return the date of a store-local timestamp, which has no time zone."""
    return to_date(ts)


def store_epoch_micros(ts: str) -> Column:
    """Convert a store-local timestamp to epoch microseconds for exact duration arithmetic."""
    # Unlike timestamp_diff, subtraction does not shift timestamps that fall in a DST gap.
    elapsed = col(ts) - store_timestamp_literal(_EPOCH.date())
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(ts) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((value - _EPOCH) // timedelta(microseconds=1)))


def store_timestamp_literal(value: date | datetime) -> Column:
    """Build a store-local ``timestamp_ntz`` literal, treating dates as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    return when(start <= end, sequence(start, end))
