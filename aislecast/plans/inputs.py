"""Default settings for the retail chain and input loaders shared by multiple plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs.conversion_training import read_examples
from aislecast.jobs.zone_training import load_zone_cleaning
from aislecast.operators.cleaning import CleaningRules, ZoneCleaning
from aislecast.operators.items import items_from_feed
from aislecast.sources.snapshots import SnapshotSource
from aislecast.sources.tables import read_table, table_path

# Reporting ranges in UTC; the end date is exclusive.
QUARTER = {"start": date(2016, 1, 1), "end": date(2016, 4, 1)}
FIRST_TWO_DAYS = {"start": date(2016, 1, 1), "end": date(2016, 1, 3)}

CHAIN_CLEANING_RULES = CleaningRules(denied_zones=("Exit Gate 2",))
SEED = 42


def read_feed_items(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Aggregate the feed to one row per item, with the given attributes from its latest read."""
    return items_from_feed(read_table(spark, data_dir, "tag_reads"), attributes)


def get_snapshot_source(data_dir: str) -> SnapshotSource:
    """Return the data directory's ``tag_snapshots`` table as a source for jobs."""
    return SnapshotSource(table_path(data_dir, "tag_snapshots"))


def build_zone_cleaning(spark: SparkSession, data_dir: str) -> ZoneCleaning:
    """Load the saved zone features with the retail chain's cleaning rules."""
    return load_zone_cleaning(
        spark, table_path(data_dir, "zone_history"), CHAIN_CLEANING_RULES
    )


def read_conversion_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved conversion feature rows that have a valid label."""
    return read_examples(spark, table_path(data_dir, "conversion_history"))
