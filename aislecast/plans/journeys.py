"""Item movements between zones and transitions to and from the sold status, from ``tag_reads``."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import journeys
from aislecast.sources.tables import read_table

WITH_STEPS = """
    WITH steps AS (
        SELECT *, row_number() OVER item AS step, lead(ts) OVER item AS next_ts,
               lead(zone) OVER item AS next_zone, lead(status) OVER item AS next_status,
               first(zone) OVER item AS first_zone,
               last(status) OVER (item ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                   AS last_status
        FROM (SELECT DISTINCT * FROM tag_reads)
        WINDOW item AS (PARTITION BY serial ORDER BY ts, read_id)
    )
"""


def presence_by_current_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily stock both by each item's last-seen zone and by its first zone."""
    return journeys.compute_daily_zone_stock(read_table(spark, data_dir, "tag_reads"))


PRESENCE_BY_CURRENT_ZONE_SQL = f"""{WITH_STEPS},
    days AS (
        SELECT zone, first_zone, unnest(generate_series(
            ts::DATE, coalesce(next_ts::DATE - 1, ts::DATE), INTERVAL 1 DAY))::DATE AS day
        FROM steps
    )
    SELECT day, zone, sum(here)::BIGINT AS n_current, sum(1 - here)::BIGINT AS n_first
    FROM (SELECT day, zone, 1 AS here FROM days UNION ALL SELECT day, first_zone, 0 FROM days)
    GROUP BY ALL
"""


def zone_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each item's consecutive reads in the same zone into one row per stay."""
    return journeys.compute_zone_stays(read_table(spark, data_dir, "tag_reads"))


ZONE_STAYS_SQL = f"""{WITH_STEPS},
    runs AS (
        SELECT *, step - row_number() OVER (PARTITION BY serial, zone ORDER BY step) AS run
        FROM steps
    )
    SELECT serial, row_number() OVER (PARTITION BY serial ORDER BY min(step)) AS stay_no, zone,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_reads,
           last(next_ts ORDER BY step) AS next_ts
    FROM runs GROUP BY serial, zone, run
"""


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves, distinct items and items that end up sold for each zone transition."""
    return journeys.count_zone_transitions(read_table(spark, data_dir, "tag_reads"))


ZONE_TRANSITIONS_SQL = f"""{WITH_STEPS}
    SELECT zone AS from_zone, next_zone AS to_zone, count(*) AS n_moves,
           count(DISTINCT serial) AS n_items,
           count(DISTINCT serial) FILTER (last_status = 'Sold') AS n_sold_items
    FROM steps WHERE next_ts IS NOT NULL AND zone IS DISTINCT FROM next_zone GROUP BY ALL
"""


def reversed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales reversed by a later read, such as returns."""
    return journeys.find_reversed_sales(read_table(spark, data_dir, "tag_reads"))


REVERSED_SALES_SQL = f"""{WITH_STEPS}
    SELECT read_id, serial, ts AS sold_ts, next_ts AS back_ts, next_status AS back_status,
           next_zone AS back_zone, step < max(step) OVER (PARTITION BY serial) AS sold_again
    FROM steps WHERE status = 'Sold'
    QUALIFY next_ts IS NOT NULL AND next_status IS DISTINCT FROM 'Sold'
"""
