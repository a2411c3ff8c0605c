"""Incremental and streaming jobs, each run from empty state over all available input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast.functions.dates import store_timestamp_literal
from aislecast.incremental.conversion_table import ConversionTable
from aislecast.incremental.item_table import ItemLifecycles
from aislecast.incremental.ledger import VersionedTableStore
from aislecast.learning.models import CONVERSION_MODEL, load_model
from aislecast.plans import feed
from aislecast.plans.accuracy import WITH_ERRORS
from aislecast.plans.journeys import WITH_STEPS
from aislecast.plans.scoring import WITH_FORECAST
from aislecast.plans.snapshots import item_states_sql
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import read_table, stream_table
from aislecast.streaming.daily_close import DailyClose
from aislecast.streaming.models import ForecastService, MonthlyModelUpdater
from aislecast.streaming.monitors import ErrorMonitor, HourlyZoneReads
from aislecast.streaming.sales import LiveConversion, LiveZoneSales
from aislecast.streaming.silent_items import SilentItemMonitor

LAST_REFRESH = date(2016, 3, 1)


def merge_item_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reads into a persisted item lifecycle table, one batch per arrival month."""
    item_table = ItemLifecycles(spark, create_scratch_folder(spark))
    item_table.merge_by_arrival_month(read_table(spark, data_dir, "tag_reads"))
    return item_table.read()


MERGE_ITEM_LIFECYCLE_SQL = feed.ITEM_LIFECYCLE_SQL


def refresh_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the conversion table and return its inserts, updates and deletes."""
    reads = read_table(spark, data_dir, "tag_reads")
    received_before_refresh = col("received_at") < store_timestamp_literal(LAST_REFRESH)
    conversion_table = ConversionTable(
        VersionedTableStore(spark, create_scratch_folder(spark))
    )
    conversion_table.refresh("initial", reads.filter(received_before_refresh))
    return conversion_table.refresh(
        f"since-{LAST_REFRESH}", reads.filter(~received_before_refresh)
    )


REFRESH_CONVERSION_RATES_SQL = f"""
    WITH old AS (
        WITH reads AS (FROM tag_reads WHERE received_at < '{LAST_REFRESH}'),
        {feed.ITEMS_OF_READS}, {feed.RATES_OF_ITEMS} FROM rates
    ),
    new AS ({feed.DAILY_CONVERSION_RATE_SQL})
    SELECT coalesce(old.day, new.day) AS day, coalesce(old.zone, new.zone) AS zone,
           coalesce(old.item_group, new.item_group) AS item_group,
           CASE WHEN old.day IS NULL THEN 'insert' WHEN new.day IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           old.n_sold AS old_sold, old.n_present AS old_present,
           new.n_sold AS new_sold, new.n_present AS new_present
    FROM old FULL JOIN new ON old.day = new.day AND old.zone IS NOT DISTINCT FROM new.zone
        AND old.item_group IS NOT DISTINCT FROM new.item_group
    WHERE old.n_sold IS DISTINCT FROM new.n_sold OR old.n_present IS DISTINCT FROM new.n_present
"""


def stream_zone_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain item states and daily sales per zone from a stream of snapshots."""
    job = LiveZoneSales(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "tag_snapshots"))


STREAM_ZONE_SALES_SQL = f"""
    SELECT day, zone, count(*) AS n_items, sum(sold)::BIGINT AS n_sold
    FROM {item_states_sql('true')} GROUP BY ALL
"""


def stream_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily conversion rates from a stream of tag reads."""
    job = LiveConversion(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "tag_reads"))


STREAM_CONVERSION_RATE_SQL = feed.DAILY_CONVERSION_RATE_SQL


def stream_provisional_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's conversion rates once, two hours after midnight, with bounded state."""
    job = DailyClose(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "tag_reads"))


STREAM_PROVISIONAL_CONVERSION_SQL = """
    WITH visits AS (
        SELECT serial, ts::DATE AS seen, first(zone ORDER BY ts, read_id) AS zone,
               last(item_group ORDER BY ts, read_id) AS item_group,
               last(status ORDER BY ts, read_id) IS NOT DISTINCT FROM 'Sold' AS sold
        FROM tag_reads WHERE received_at < ts::DATE + INTERVAL 26 HOUR GROUP BY 1, 2
    ),
    linked AS (
        SELECT *, coalesce(seen - lag(seen) OVER item > 14, true) AS is_new,
               lag(sold) OVER item AS was_sold, lead(seen) OVER item AS next_seen
        FROM visits WINDOW item AS (PARTITION BY serial ORDER BY seen)
    ),
    lives AS (
        SELECT * REPLACE (first(zone) OVER (PARTITION BY serial, life ORDER BY seen) AS zone)
        FROM (
            SELECT *, sum(is_new::INT) OVER (PARTITION BY serial ORDER BY seen) AS life FROM linked
        )
    ),
    days AS (
        SELECT seen + unnest(range(if(sold, 1, least(next_seen - seen, 15))))::INT AS day,
               zone, item_group, sold
        FROM lives WHERE is_new OR NOT (sold AND was_sold)
    )
    SELECT day, zone, item_group, count(*) FILTER (sold) AS n_sold, count(*) AS n_present,
           n_sold / n_present AS conversion_rate
    FROM days WHERE day + INTERVAL 26 HOUR <= (SELECT max(received_at) FROM tag_reads)
    GROUP BY day, zone, item_group HAVING n_sold > 0
"""


def stream_hourly_zone_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of tag reads and count them per zone and hour."""
    job = HourlyZoneReads(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "tag_reads"))


STREAM_HOURLY_ZONE_READS_SQL = """
    SELECT date_trunc('hour', ts) AS hour_start, zone, count(DISTINCT read_id) AS n_reads,
           count(DISTINCT read_id) FILTER (status = 'Sold') AS n_sold_reads
    FROM tag_reads GROUP BY ALL
"""


def stream_silent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unsold items with no reads for more than two weeks."""
    job = SilentItemMonitor(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "tag_reads"))


STREAM_SILENT_ITEMS_SQL = f"""{WITH_STEPS}
    SELECT read_id, serial, zone, ts AS silent_from, next_ts AS seen_again
    FROM steps
    WHERE status IS DISTINCT FROM 'Sold'
      AND coalesce(next_ts, (SELECT max(ts) FROM tag_reads)) > ts + INTERVAL 14 DAY
"""


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of forecast requests and summarize the predictions written for each."""
    model = load_model(spark, data_dir, CONVERSION_MODEL)
    job = ForecastService(spark, create_scratch_folder(spark), model)
    return job.catch_up(stream_table(spark, data_dir, "forecast_requests"))


STREAM_FORECAST_REQUESTS_SQL = f"""{WITH_FORECAST}
    SELECT request_id, verdict, count(row_no) AS n_rows, n_rows - count(prediction) AS n_unscored,
           min(prediction) AS min_prediction, avg(prediction) AS mean_prediction,
           max(prediction) AS max_prediction
    FROM requests LEFT JOIN forecast USING (request_id) GROUP BY request_id, verdict
"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each zone's prediction error over sliding seven-day windows."""
    job = ErrorMonitor(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


STREAM_ERROR_MONITOR_SQL = f"""{WITH_ERRORS}
    SELECT window_start, zone, count(*) AS n_rows, avg(absolute_error) AS mae,
           sqrt(avg(squared_error)) AS rmse
    FROM (SELECT *, day - unnest(range(7))::INT AS window_start FROM scored) GROUP BY ALL
"""


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the conversion model incrementally by month, without reprocessing earlier rows."""
    job = MonthlyModelUpdater(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "conversion_history"))
