"""Parse forecast requests, each a ``request_id`` and a user-supplied ``args`` list.

A single-day request has one element, ``year,month,_,day,_,zone,group``: a feature row whose week
and weekday are ignored. A date-range request has four: start and end as ``day/month/yy``, zone
and group. Extra fields and elements are ignored, and whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    datediff,
    explode,
    get,
    greatest,
    lit,
    split,
    struct,
    when,
)

from aislecast.functions.dates import calendar_features, date_sequence
from aislecast.functions.parsing import (
    date_from_parts,
    prevent_filter_pushdown,
    parse_request_date,
)
from aislecast.sources.tables import single_row_df

# Wildcard for zone or group that selects every value known to the model.
ALL_VALUES = "all"
OK = "ok"
REVERSED = "reversed"
MALFORMED = "malformed"


def build_single_request(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Build a single-row requests DataFrame from an argument list."""
    return single_row_df(spark).select(
        lit(1).cast("long").alias("request_id"),
        lit(list(args)).cast("array<string>").alias("args"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests in either format, adding ``verdict``, dates, zone, group and day count."""
    fields = col("fields")
    day = date_from_parts(get(fields, 0), get(fields, 1), get(fields, 3))
    start, end = (parse_request_date(get("args", index)) for index in (0, 1))
    request_schema = (
        "struct<start_day: date, end_day: date, zone: string, item_group: string>"
    )
    day_request = struct(day, day, get(fields, 5), get(fields, 6)).cast(request_schema)
    range_request = struct(start, end, get("args", 2), get("args", 3)).cast(
        request_schema
    )
    request_struct = when(array_size("args") == 1, day_request).otherwise(range_request)
    parsed = (
        requests.withColumn("fields", split(get("args", 0), ","))
        .withColumn("asked", prevent_filter_pushdown(request_struct))
        .select(*requests.columns, "asked.*")
    )

    n_days = datediff("end_day", "start_day") + 1
    is_complete = (
        n_days.isNotNull() & col("zone").isNotNull() & col("item_group").isNotNull()
    )
    request_columns = ("start_day", "end_day", "zone", "item_group")
    return parsed.select(
        *requests.columns,
        when(~is_complete, MALFORMED)
        .when(n_days < 1, REVERSED)
        .otherwise(OK)
        .alias("verdict"),
        *[when(is_complete, col(name)).alias(name) for name in request_columns],
        when(is_complete, greatest(n_days, lit(0))).alias("n_days"),
    )


def with_requested_days(parsed_requests: DataFrame) -> DataFrame:
    """Explode to one row per requested ``day`` with calendar features, dropping invalid requests."""
    days = date_sequence(col("start_day"), col("end_day"))
    return parsed_requests.withColumn("day", explode(days)).select(
        "*", *calendar_features("day")
    )
