"""Storing, cleaning, splitting and encoding ``zone_history`` and ``conversion_history``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from aislecast.incremental.monthly_features import MonthlyFeatures
from aislecast.jobs.zone_training import clean_zone_features
from aislecast.learning.validation import assign_random_split
from aislecast.learning.vocabulary import build_vocabulary, one_hot_encode
from aislecast.operators.histograms import compute_histogram
from aislecast.operators.ordering import get_rows_at_positions
from aislecast.plans.inputs import (
    CHAIN_CLEANING_RULES,
    SEED,
    read_conversion_examples,
    build_zone_cleaning,
)
from aislecast.schemas import CONVERSION_FIELDS, ZONE_FIELDS
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import read_table, table_path
from aislecast.sources.text_export import read_text, write_text

ZONE_COLUMNS = ", ".join(ZONE_FIELDS)

_WITH_CLEANING = """
    WITH finite AS (
        SELECT *, avg(label) OVER () AS mean, nullif(stddev_pop(label) OVER (), 0) AS std,
               count(*) OVER (PARTITION BY zone) AS zone_rows
        FROM zone_history WHERE isfinite(label)
    ),
    supported AS (FROM finite WHERE zone_rows > 20),
    allowed AS (FROM supported WHERE zone IS DISTINCT FROM 'Exit Gate 2'),
    trimmed AS (SELECT *, (label - mean) / std AS z FROM allowed WHERE z < 0.25)
"""

WITH_FEATURE_VALUES = f"""
    WITH feature_values AS (
        SELECT feature_id, store_id, label, unnest(range(7)) AS field_no,
               unnest({list(CONVERSION_FIELDS)}) AS field,
               unnest([{', '.join(f'{field}::VARCHAR' for field in CONVERSION_FIELDS)}]) AS value
        FROM conversion_history
    )
"""

_WITH_VOCABULARY = f"""{WITH_FEATURE_VALUES},
    entries AS (
        SELECT field_no, field, value FROM feature_values WHERE isfinite(label)
        UNION SELECT 1, 'month', unnest(range(1, 13))::VARCHAR
    ),
    indexed AS (
        SELECT *, (row_number() OVER (
            PARTITION BY field ORDER BY if(field_no < 5, TRY_CAST(value AS INT), 0),
            value NULLS LAST) - 1)::INT AS idx
        FROM entries
    ),
    vocabulary AS (
        SELECT field, value, idx, (row_number() OVER (ORDER BY field_no, idx) - 1)::INT AS position
        FROM indexed
    )
"""


def monthly_feature_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save zone features by month, rewrite the latest month, and load all months."""
    features = read_table(spark, data_dir, "zone_history")
    feature_store = MonthlyFeatures(spark, create_scratch_folder(spark))
    feature_store.save(features)
    for period in feature_store.periods[-1:]:
        year, month = map(int, period.split("-"))
        feature_store.save(features.filter(f"year = {year} AND month = {month}"))
    return feature_store.load().select(
        "feature_id", "period", "store_id", *ZONE_FIELDS, "label"
    )


MONTHLY_FEATURE_FOLDERS_SQL = f"""
    SELECT feature_id, printf('%04d-%02d', year, month) AS period, store_id, {ZONE_COLUMNS}, label
    FROM zone_history
"""


def export_features_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export zone features as comma-separated text, and read them back."""
    features = read_table(spark, data_dir, "zone_history").select(*ZONE_FIELDS, "label")
    export_path = f"{create_scratch_folder(spark)}/features_text"
    write_text(features, export_path)
    return read_text(spark, export_path, features.schema)


EXPORT_FEATURES_TEXT_SQL = f"SELECT {ZONE_COLUMNS}, label FROM zone_history"


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 zone feature rows and the row at index 280, ordered by date and zone."""
    features = read_table(spark, data_dir, "zone_history").drop("store_id")
    sort_keys = ["year", "month", "day_of_month", asc_nulls_last("zone"), "feature_id"]
    return get_rows_at_positions(features, sort_keys, [*range(20), 280])


PREVIEW_FEATURES_SQL = f"""
    SELECT row_number() OVER (ORDER BY year, month, day_of_month, zone NULLS LAST, feature_id) - 1
               AS row_no, feature_id, {ZONE_COLUMNS}, label
    FROM zone_history QUALIFY row_no < 20 OR row_no = 280
"""


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    shares: tuple[float, float] = (7, 3),
) -> DataFrame:
    """Assign zone feature rows to a reproducible random train/test split."""
    split = assign_random_split(["feature_id"], seed, shares).alias("side")
    return read_table(spark, data_dir, "zone_history").select(
        "feature_id", "zone", "label", split
    )


def clean_zone_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize zone sales and remove low-support zones, denylisted zones and high outliers."""
    history_path = table_path(data_dir, "zone_history")
    return clean_zone_features(
        spark, history_path, create_scratch_folder(spark), rules=CHAIN_CLEANING_RULES
    )


CLEAN_ZONE_FEATURES_JOB_SQL = (
    f"{_WITH_CLEANING} SELECT feature_id, {ZONE_COLUMNS}, z FROM trimmed"
)


def zone_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone has enough feature rows for training and whether it is denylisted."""
    return build_zone_cleaning(spark, data_dir).zone_support()


ZONE_SUPPORT_SQL = """
    SELECT zone, count(*) AS n_rows, n_rows > 20 AS supported,
           zone IS NOT DISTINCT FROM 'Exit Gate 2' AS denied, supported AND NOT denied AS kept
    FROM zone_history WHERE isfinite(label) GROUP BY zone
"""


def cleaning_stage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and zone counts, label mean and standard deviation after each cleaning stage."""
    return build_zone_cleaning(spark, data_dir).stage_statistics()


CLEANING_STAGE_STATISTICS_SQL = _WITH_CLEANING + " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT [zone]) AS n_zones,
           avg(label) AS label_mean, stddev_pop(label) AS label_std
    FROM {stage}
    """ for stage in ("finite", "supported", "allowed", "trimmed"))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the cleaned training labels, with bin edges as z-scores."""
    cleaning = build_zone_cleaning(spark, data_dir)
    scaled_edges = {
        edge: cleaning.scale.apply(col(edge)) for edge in ("lower_edge", "upper_edge")
    }
    return compute_histogram(cleaning.kept_rows(), col("label")).withColumns(
        scaled_edges
    )


def histogram_sql(values: str) -> str:
    """Build the SQL for a ten-bin histogram of column ``v`` in the ``values`` subquery."""
    return f"""
        WITH ranged AS (SELECT v, min(v) OVER () AS lo, max(v) OVER () AS hi FROM ({values})),
        bins AS (
            SELECT unnest(range(if(lo = hi, 1, 10)))::INT AS bin, lo, hi
            FROM (SELECT DISTINCT lo, hi FROM ranged)
        ),
        binned AS (
            SELECT if(lo = hi, 0, least(floor(10 * (v - lo) / (hi - lo)), 9)) AS own FROM ranged
        )
        SELECT bin, lo + bin * (hi - lo) / 10 AS lower_edge,
               lo + (bin + 1) * (hi - lo) / 10 AS upper_edge, count(own) AS n_rows
        FROM bins LEFT JOIN binned ON bin = own GROUP BY bin, lo, hi
    """


LABEL_HISTOGRAM_SQL = f"""{_WITH_CLEANING}
    SELECT bin, (lower_edge - mean) / std AS lower_edge, (upper_edge - mean) / std AS upper_edge,
           n_rows
    FROM (
        SELECT *, (SELECT min(mean) FROM finite) AS mean, (SELECT min(std) FROM finite) AS std
        FROM ({histogram_sql('SELECT label AS v FROM trimmed')})
    )
"""


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the distinct values of each conversion feature, always including all twelve months."""
    return build_vocabulary(
        read_conversion_examples(spark, data_dir), CONVERSION_FIELDS
    )


FEATURE_VOCABULARY_SQL = f"{_WITH_VOCABULARY} FROM vocabulary"


def one_hot_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each conversion feature row as a sparse vector, with its label."""
    examples = read_conversion_examples(spark, data_dir)
    encoded = one_hot_encode(
        examples, feature_vocabulary(spark, data_dir), CONVERSION_FIELDS
    )
    return encoded.select("feature_id", "label", "width", "positions")


ONE_HOT_TRAINING_TABLE_SQL = f"""{_WITH_VOCABULARY}
    SELECT feature_id, label, (SELECT count(*) FROM vocabulary)::INT AS width,
           list(position ORDER BY position) AS positions
    FROM feature_values AS f JOIN vocabulary AS v
        ON f.field = v.field AND f.value IS NOT DISTINCT FROM v.value
    WHERE isfinite(label) GROUP BY feature_id, label
"""
