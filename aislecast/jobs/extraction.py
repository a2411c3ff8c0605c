"""Extract Parquet tables from raw logs, snapshots and JSON dumps."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, trunc, when

from aislecast.errors import raise_if_not_empty, require_columns
from aislecast.functions.dates import utc_date
from aislecast.operators import documents, snapshots
from aislecast.operators.conversion import build_conversion_features
from aislecast.operators.items import LOG_ORDER, aggregate_items
from aislecast.operators.read_logs import STANDARD_LAYOUT, LogLayout
from aislecast.session import preferred_settings
from aislecast.sources.folders import Paths, temporary_folder
from aislecast.sources.log_files import TextLogs, scan_log_files
from aislecast.sources.snapshots import SnapshotSource, as_snapshots
from aislecast.sources.tables import read_parquet, write_parquet
from aislecast.sources.text_export import write_text

_log = logging.getLogger(__name__)

# Parquet stores no min/max statistics for timestamps in Spark's default INT96 encoding.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def extract_conversion_features(
    spark: SparkSession,
    logs: Paths,
    output: str,
    *,
    layout: LogLayout = STANDARD_LAYOUT,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Compute daily conversion rates per zone and product group from text logs.

    Writes ``quarantine`` (invalid lines with rejection reasons) and ``features``, which is returned.
    With ``strict``, any invalid line fails the job after the quarantine table is written.
    """
    with temporary_folder(spark) as temp_folder:
        text_logs = TextLogs(scan_log_files(spark, logs), layout, temp_folder)
        quarantine = write_parquet(text_logs.rejects(), f"{output}/quarantine")
        if strict:
            raise_if_not_empty(
                quarantine, f"the logs have bad lines, listed in {output}/quarantine"
            )
        features = build_conversion_features(
            aggregate_items(text_logs.reads(), LOG_ORDER)
        )
        return write_parquet(features, f"{output}/features", single_file)


@dataclass(frozen=True)
class ZoneExtraction:
    """Output tables of a zone extraction, each saved in the subfolder of the same name."""

    features: DataFrame
    group_sales: DataFrame
    stage_counts: DataFrame


def extract_zone_features(
    spark: SparkSession,
    source: SnapshotSource,
    output: str,
    *,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    group_id: int = snapshots.MERCHANDISE_GROUP_ID,
    sold_only: bool = False,
    text_output: str | None = None,
) -> ZoneExtraction:
    """Count the items sold per zone and day in the snapshots from ``start`` up to ``end``.

    An item counts as sold if its latest status is sold or, with ``sold_only``, if any status is.
    Snapshots are scanned once: features and stage counts are aggregated from sales per product
    group. With ``text_output``, the features are also written to that path as a single text file.
    """
    flattened = snapshots.flatten(source.read(spark), start, end, group_id, sold_only)
    variant = snapshots.SOLD_ONLY if sold_only else snapshots.ALL_STATUS
    return _save_zone_features(flattened, variant, output, text_output)


def extract_dump_features(
    docs: DataFrame,
    output: str,
    *,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    group_id: int = snapshots.MERCHANDISE_GROUP_ID,
    text_output: str | None = None,
) -> ZoneExtraction:
    """Count items whose latest status is sold, per zone and day, from a JSON dump of snapshots.

    Writes ``documents`` via ``load_snapshot_dump``, including quarantined rows, and then the same
    tables as ``extract_zone_features``. Stage counts also include document counts per ``verdict``.
    """
    require_columns(docs.schema, ["doc_id", "doc"], "the dump")
    loaded_docs = load_snapshot_dump(docs, f"{output}/documents")
    flattened = snapshots.flatten(as_snapshots(loaded_docs), start, end, group_id)
    verdict_counts = loaded_docs.groupBy(
        concat(lit("documents_"), "verdict").alias("stage")
    ).count()
    return _save_zone_features(
        flattened, snapshots.ALL_STATUS, output, text_output, verdict_counts
    )


def load_snapshot_dump(docs: DataFrame, output: str) -> DataFrame:
    """Load JSON documents into a table partitioned by ``verdict`` and ``month``, and return it.

    The ``verdict=ok`` partition holds valid snapshots, sorted by timestamp to enable data skipping
    in time range queries. The others hold quarantined documents, and only they retain the raw JSON.
    """
    require_columns(docs.schema, ["doc"], "the dump")
    spark = docs.sparkSession
    validated_docs = documents.validate_documents(docs).withColumns(
        {
            "doc": when(col("verdict") != documents.OK, col("doc")),
            "month": trunc(utc_date("ts"), "month"),
        }
    )
    writer = validated_docs.sortWithinPartitions("verdict", "month", "ts").write
    with preferred_settings(spark, _TIMESTAMP_MICROS_CONF):
        writer.partitionBy("verdict", "month").parquet(output)
    return read_parquet(spark, output, validated_docs.schema)


def _save_zone_features(
    flattened: DataFrame,
    variant: str,
    output: str,
    text_output: str | None,
    upstream_counts: DataFrame | None = None,
) -> ZoneExtraction:
    sales = write_parquet(
        snapshots.aggregate_zone_sales(flattened, ["item_group"]),
        f"{output}/group_sales",
    )
    features = write_parquet(
        snapshots.build_sales_features(sales), f"{output}/features"
    )
    if text_output is not None:
        write_text(features, text_output, single_file=True)

    counts = snapshots.stage_counts(
        sales.withColumn("variant", lit(variant)), [variant]
    )
    if upstream_counts is not None:
        counts = counts.union(upstream_counts.select(lit(variant), "stage", "count"))
    counts = write_parquet(counts, f"{output}/stage_counts")
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "rows per stage: %s", {row.stage: row.n_rows for row in counts.collect()}
        )
    return ZoneExtraction(features, sales, counts)
