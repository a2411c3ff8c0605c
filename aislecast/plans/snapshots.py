"""Zone sales from the tracking database: ``tag_snapshots`` and its dump ``snapshot_docs``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs.extraction import (
    extract_dump_features,
    extract_zone_features,
    load_snapshot_dump,
)
from aislecast.operators import documents, snapshots
from aislecast.operators.items import reconcile_items
from aislecast.plans.feed import CALENDAR_OF_DAY, WITH_FEED
from aislecast.plans.inputs import (
    FIRST_TWO_DAYS,
    QUARTER,
    read_feed_items,
    get_snapshot_source,
)
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import read_table, table_path

_FLAT = """
    SELECT snapshot_id, value.serialnumber AS serial, make_timestamp(epoch_us(time)) AS ts,
           value.zone.value.name AS zone, value.sgroup.value AS item_group,
           (value.status.value IS NOT DISTINCT FROM 'Sold')::INT AS sold
    FROM tag_snapshots WHERE value.groupid = 3 AND time IS NOT NULL
"""
_IN_QUARTER = "ts >= '{start}' AND ts < '{end}'".format(**QUARTER)
_IN_FIRST_TWO_DAYS = "ts >= '{start}' AND ts < '{end}'".format(**FIRST_TWO_DAYS)


def item_states_sql(condition: str) -> str:
    """Build a subquery for item states from the merchandise snapshots matching ``condition``."""
    return f"""(
        SELECT serial, max(ts) AS last_ts, first(zone ORDER BY ts, snapshot_id) AS zone,
               last(item_group ORDER BY ts, snapshot_id) AS item_group,
               last(sold ORDER BY ts, snapshot_id) AS sold, max(ts)::DATE AS day, count(*) AS n
        FROM ({_FLAT}) WHERE {condition} GROUP BY serial
    )"""


def _read_merchandise_snapshots(
    spark: SparkSession, data_dir: str, **bounds: date
) -> DataFrame:
    return snapshots.flatten(get_snapshot_source(data_dir).read(spark), **bounds)


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's merchandise snapshots with their nested fields flattened."""
    return _read_merchandise_snapshots(spark, data_dir, **QUARTER)


FLATTEN_SNAPSHOTS_SQL = f"FROM ({_FLAT}) WHERE {_IN_QUARTER}"


def item_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest state from the snapshots."""
    return snapshots.get_latest_item_states(
        _read_merchandise_snapshots(spark, data_dir)
    )


ITEM_LAST_STATE_SQL = f"SELECT * EXCLUDE (day, n) FROM {item_states_sql('true')}"


def sold_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarter's items and sales per day and zone."""
    return snapshots.aggregate_zone_sales(flatten_snapshots(spark, data_dir)).drop(
        "n_snapshots"
    )


SOLD_PER_ZONE_DAY_SQL = f"""
    SELECT day, zone, count(*) AS n_items, sum(sold)::BIGINT AS n_sold
    FROM {item_states_sql(_IN_QUARTER)} GROUP BY ALL
"""


def sold_per_zone_group_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarter's items and sales per day, zone and product group."""
    sales = snapshots.aggregate_zone_sales(
        flatten_snapshots(spark, data_dir), ["item_group"]
    )
    return sales.drop("n_snapshots")


SOLD_PER_ZONE_GROUP_DAY_SQL = f"""
    SELECT day, zone, item_group, count(*) AS n_items, sum(sold)::BIGINT AS n_sold
    FROM {item_states_sql(_IN_QUARTER)} GROUP BY ALL
"""


def sold_only_zone_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract counts of items with any sold snapshot per zone and day, for January 1 and 2."""
    source = get_snapshot_source(data_dir)
    output_dir = create_scratch_folder(spark)
    return extract_zone_features(
        spark, source, output_dir, sold_only=True, **FIRST_TWO_DAYS
    ).features


SOLD_ONLY_ZONE_FEATURES_JOB_SQL = f"""
    SELECT {CALENDAR_OF_DAY}, zone, count(*)::DOUBLE AS label
    FROM {item_states_sql(f'{_IN_FIRST_TWO_DAYS} AND sold = 1')} GROUP BY day, zone
"""


def all_status_zone_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quarter's daily zone sales, based on final item status, as a table and text."""
    source = get_snapshot_source(data_dir)
    output_dir = create_scratch_folder(spark)
    text_path = f"{output_dir}/features_text"
    return extract_zone_features(
        spark, source, output_dir, text_output=text_path, **QUARTER
    ).features


ALL_STATUS_ZONE_FEATURES_JOB_SQL = f"""
    SELECT {CALENDAR_OF_DAY}, zone, sum(sold)::DOUBLE AS label
    FROM {item_states_sql(_IN_QUARTER)} GROUP BY day, zone
"""


def gap_filled_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete daily sales series for every zone, filling missing days with zeros."""
    return snapshots.build_gap_filled_features(
        flatten_snapshots(spark, data_dir), **QUARTER
    )


GAP_FILLED_ZONE_FEATURES_SQL = f"""
    WITH states AS {item_states_sql(_IN_QUARTER)},
    padded AS (
        SELECT day, zone, sold, true AS observed FROM states
        UNION ALL
        SELECT DATE '2016-01-01' + unnest(range(91))::INT, zone, 0, false
        FROM (SELECT DISTINCT zone FROM states)
    )
    SELECT {CALENDAR_OF_DAY}, zone, sum(sold)::DOUBLE AS label, bool_or(observed) AS observed
    FROM padded GROUP BY day, zone
"""


def snapshot_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage of both extraction variants to show where data is dropped."""
    variant_snapshots = snapshots.explode_variants(flatten_snapshots(spark, data_dir))
    sales = snapshots.aggregate_zone_sales(
        variant_snapshots, ["item_group"], by=["variant"]
    )
    return snapshots.stage_counts(sales, [snapshots.ALL_STATUS, snapshots.SOLD_ONLY])


SNAPSHOT_STAGE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{variant}' AS variant,
           unnest(['snapshots', 'items', 'zone_days', 'zone_group_days']) AS stage,
           unnest([coalesce(sum(n), 0)::BIGINT, count(*), count(DISTINCT (day, zone)),
                   count(DISTINCT (day, zone, item_group))]) AS n_rows
    FROM {item_states_sql(f'{_IN_QUARTER} AND {condition}')}
    """ for variant, condition in (("all_status", "true"), ("sold_only", "sold = 1")))


def sold_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts of items ever sold and items whose final status is sold, per day and zone."""
    return snapshots.reconcile_sales(flatten_snapshots(spark, data_dir))


SOLD_COUNT_RECONCILIATION_SQL = f"""
    SELECT day, zone, sum(ever)::BIGINT AS n_ever_sold, sum(1 - ever)::BIGINT AS n_finally_sold,
           n_ever_sold - n_finally_sold AS difference
    FROM (
        SELECT day, zone, 1 AS ever FROM {item_states_sql(f'{_IN_QUARTER} AND sold = 1')}
        UNION ALL
        SELECT day, zone, 0 FROM {item_states_sql(_IN_QUARTER)} WHERE sold = 1
    )
    GROUP BY day, zone
"""


def read_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each item's state between the read feed and the snapshots."""
    feed_items = read_feed_items(spark, data_dir, "item_group")
    return reconcile_items(feed_items, item_last_state(spark, data_dir))


READ_SNAPSHOT_RECONCILIATION_SQL = f"""{WITH_FEED}
    SELECT serial, r.zone AS read_zone, r.item_group AS read_group, r.sold AS read_sold,
           s.zone AS snapshot_zone, s.item_group AS snapshot_group, s.sold AS snapshot_sold,
           CASE WHEN s.sold IS NULL THEN 'reads_only'
                WHEN r.sold IS NULL THEN 'snapshots_only'
                WHEN r.zone IS NOT DISTINCT FROM s.zone AND r.sold = s.sold
                     AND r.item_group IS NOT DISTINCT FROM s.item_group THEN 'agree'
                ELSE 'differ' END AS verdict
    FROM items AS r FULL JOIN {item_states_sql('serial IS NOT NULL')} AS s USING (serial)
"""


_WITH_OBJECTS = """
    objects AS MATERIALIZED (
        SELECT doc_id,
               CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
        FROM snapshot_docs
    )
"""


def _json_string_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def load_snapshot_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON dump into a table of snapshots and quarantine malformed documents."""
    docs = read_table(spark, data_dir, "snapshot_docs")
    loaded_docs = load_snapshot_dump(docs, f"{create_scratch_folder(spark)}/snapshots")
    return loaded_docs.select("doc_id", "verdict", *documents.SNAPSHOT_COLUMNS)


LOAD_SNAPSHOT_DOCS_SQL = rf"""
    WITH {_WITH_OBJECTS},
    judged AS (
        SELECT doc_id, doc, {_json_string_sql('time')} AS time,
               CASE WHEN regexp_full_match(time,
                   '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
               THEN make_timestamp(epoch_us(TRY_CAST(time AS TIMESTAMPTZ))) END AS ts,
               CASE WHEN doc IS NULL THEN 'not_object' WHEN ts IS NULL THEN 'bad_time'
                    WHEN json_type(doc, '$.value') = 'OBJECT' THEN 'ok'
                    ELSE 'no_value' END AS verdict
        FROM objects
    )
    SELECT doc_id, verdict, if(verdict = 'ok', ts, NULL) AS ts,
           CASE WHEN json_type(doc, '$.value.groupId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.value.groupId' AS INT) END AS group_id,
           {_json_string_sql('value.serialNumber')} AS serial,
           {_json_string_sql('value.zone.value.name')} AS zone,
           {_json_string_sql('value.sGroup.value')} AS item_group,
           {_json_string_sql('value.status.value')} AS status
    FROM (SELECT * REPLACE (if(verdict = 'ok', doc, NULL) AS doc) FROM judged)
"""


def docs_to_zone_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quarter's daily zone sales, based on final item status, from the JSON dump."""
    docs = spark.read.parquet(table_path(data_dir, "snapshot_docs"))
    output_dir = create_scratch_folder(spark)
    text_path = f"{output_dir}/features_text"
    return extract_dump_features(
        docs, output_dir, text_output=text_path, **QUARTER
    ).features


DOCS_TO_ZONE_FEATURES_JOB_SQL = f"""
    SELECT {CALENDAR_OF_DAY}, zone, count(*) FILTER (status = 'Sold')::DOUBLE AS label
    FROM (
        SELECT max(ts)::DATE AS day, first(zone ORDER BY ts, doc_id) AS zone,
               last(status ORDER BY ts, doc_id) AS status
        FROM ({LOAD_SNAPSHOT_DOCS_SQL}) WHERE group_id = 3 AND {_IN_QUARTER} GROUP BY serial
    )
    GROUP BY day, zone
"""


def snapshot_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths, types and frequencies of the fields in the JSON dump."""
    return documents.profile_fields(read_table(spark, data_dir, "snapshot_docs"))


SNAPSHOT_FIELD_PROFILE_SQL = f"""
    WITH RECURSIVE {_WITH_OBJECTS},
    members AS (
        SELECT doc_id, NULL::VARCHAR AS path, doc::JSON AS member, 'OBJECT' AS kind FROM objects
        UNION ALL
        SELECT doc_id, concat_ws('.', parent.path, child.key), child.value, child.type
        FROM (FROM members WHERE kind = 'OBJECT') AS parent, json_each(parent.member) AS child
    )
    SELECT path,
           CASE WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
                WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
           count(DISTINCT doc_id) AS n_docs, n_docs / (SELECT count(doc) FROM objects) AS share
    FROM members WHERE path IS NOT NULL GROUP BY 1, 2
"""
