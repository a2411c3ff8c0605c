"""A regression tree for conversion rates, as a non-linear alternative to the linear model.

The tree is trained with MLlib. Rows with identical features are first aggregated into one weighted
row, which gives the same splits. Rare zones and item groups share an "other" category, which
bounds the vocabulary size regardless of data volume and provides a fallback for unseen values.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from aislecast.learning.vocabulary import (
    FEATURE_KEY,
    FeatureLookup,
    build_feature_array,
)
from aislecast.operators.measuring import Measured, checkpoint, checkpoint_and_measure
from aislecast.schemas import CALENDAR_FIELDS, CONVERSION_FIELDS
from aislecast.session import compute_task_count
from aislecast.sources.folders import publishing
from aislecast.sources.tables import single_row_df, read_parquet

MAX_DEPTH = 8
MIN_SHARE = 0.005
_ENCODED_FIELDS = ("zone", "item_group")
_VOCABULARY_SCHEMA = (
    "field string, value string, is_pool boolean, code int, mean double"
)
_TREE_PARAMS_SCHEMA = "growth string, min_share double"
_ZONE_BIT_COLUMNS = [f"zone_bit_{bit}" for bit in range(MAX_DEPTH)]
# Candidate sets of feature columns, in the order they are tried.
FEATURE_SETS = {
    "all fields": [*CALENDAR_FIELDS, "zone_code", "item_group_code"],
    "all fields, zones by bits": [
        *CALENDAR_FIELDS,
        *_ZONE_BIT_COLUMNS,
        "item_group_code",
    ],
    "zones only": _ZONE_BIT_COLUMNS,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree with its zone and item group encodings and its training parameters."""

    vocabulary: Measured
    stages: PipelineModel
    growth: str
    min_share: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the mean training label of the row's leaf, never null."""
        scored_df = self.stages.transform(_encode_features(df, self.vocabulary))
        return scored_df.select(
            *df.columns, col("prediction").alias("prediction", metadata={})
        )

    def save(self, folder: str) -> None:
        """Write the tree, its vocabulary and its training parameters to a new folder."""
        spark = self.vocabulary.rows.sparkSession
        with publishing(spark, folder) as staging_dir:
            self.vocabulary.rows.write.parquet(f"{staging_dir}/vocabulary")
            self.stages.save(f"{staging_dir}/tree")
            params = {
                "growth": lit(self.growth),
                "min_share": lit(float(self.min_share)),
            }
            single_row_df(spark).withColumns(params).write.parquet(
                f"{staging_dir}/growth"
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a saved tree."""
        vocabulary = _measure_vocabulary(
            read_parquet(spark, f"{folder}/vocabulary", _VOCABULARY_SCHEMA)
        )
        params = read_parquet(spark, f"{folder}/growth", _TREE_PARAMS_SCHEMA).first()
        return cls(vocabulary, PipelineModel.load(f"{folder}/tree"), *params)


def fit_tree(examples: DataFrame, min_share: float = MIN_SHARE) -> TreeModel | None:
    """Fit a tree whose training error is no worse than the zone-mean baseline.

    Zones and item groups with less than ``min_share`` of the rows are bucketed as "other". Greedy
    splitting can reach the maximum depth before separating all zones. If the tree underperforms
    the baseline, a warning is logged and the next entry in ``FEATURE_SETS`` is tried. The last
    cannot fail: codes are ordered by mean label, so splits on their bits always separate zones
    with different means.

    Returns None if ``examples`` is empty.
    """
    if min_share * (2**MAX_DEPTH - 1) < 1:
        raise ValueError(
            f"min_share must be at least 1/{2**MAX_DEPTH - 1}, for codes to fit"
        )
    aggregated_df = examples.groupBy(*CONVERSION_FIELDS).agg(
        count("*").alias("n"), avg("label").alias("label")
    )
    measured = checkpoint_and_measure(aggregated_df, total=F.sum("n"))
    if measured.n_rows == 0:
        return None
    vocabulary = _measure_vocabulary(
        _build_target_encoding(measured.rows, min_share * measured.statistics["total"])
    )
    # MLlib samples rows to find thresholds; fixed partitioning and order make that deterministic.
    n_partitions = compute_task_count(
        examples.sparkSession, measured.n_rows, rows_per_task=10_000
    )
    partitioned_df = measured.rows.repartition(n_partitions, *CONVERSION_FIELDS)
    encoded_df = _encode_features(
        partitioned_df.sortWithinPartitions(*CONVERSION_FIELDS), vocabulary
    )
    encoded_df = checkpoint(
        encoded_df.withColumn("zone_mean", _zone_means(vocabulary)[col("zone_code")])
    )
    if measured.n_rows == 1:
        # MLlib requires at least two rows; duplicating the row leaves the means unchanged.
        encoded_df = encoded_df.union(encoded_df)

    error_exprs = [
        expr(f"sum(n * pow(label - {prediction_col}, 2))")
        for prediction_col in ("prediction", "zone_mean")
    ]
    for feature_set, feature_cols in FEATURE_SETS.items():
        pipeline = _fit_tree_pipeline(encoded_df, feature_cols)
        tree_error, baseline_error = (
            pipeline.transform(encoded_df).agg(*error_exprs).first()
        )
        if tree_error <= baseline_error or feature_cols is _ZONE_BIT_COLUMNS:
            break
        _log.warning(
            "the tree on %s is worse than the zone means; growing another", feature_set
        )
    return TreeModel(vocabulary, pipeline, feature_set, min_share)


def _build_target_encoding(aggregated_df: DataFrame, min_rows: float) -> DataFrame:
    """Assign codes to each field's frequent values and "other" bucket, ordered by mean label."""
    sum_exprs = [F.sum("n").alias("n"), F.sum("label_sum").alias("label_sum")]
    label_sum = (col("n") * col("label")).alias("label_sum")
    field_values = aggregated_df.select(
        inline(build_feature_array(_ENCODED_FIELDS)), "n", label_sum
    )
    is_rare = col("n") < min_rows
    category_means = (
        field_values.groupBy(*FEATURE_KEY)
        .agg(*sum_exprs)
        .groupBy(
            "field",
            when(~is_rare, col("value")).alias("value"),
            is_rare.alias("is_pool"),
        )
        .agg((F.sum("label_sum") / F.sum("n")).alias("mean"))
    )
    window = Window.partitionBy("field").orderBy("mean", "is_pool", "value")
    code = (row_number().over(window) - 1).alias("code")
    return category_means.select(*FEATURE_KEY, "is_pool", code, "mean")


def _measure_vocabulary(vocabulary: DataFrame) -> Measured:
    """Checkpoint a vocabulary and record each field's cardinality and fallback code."""
    statistics = {}
    for name in _ENCODED_FIELDS:
        matches_field = col("field") == name
        other_code = F.max(when(matches_field & col("is_pool"), col("code")))
        statistics[f"{name}_codes"] = count_if(matches_field)
        statistics[f"{name}_other"] = coalesce(
            other_code, (count_if(matches_field) / 2).cast("int")
        )
    return checkpoint_and_measure(vocabulary, **statistics)


def _zone_means(vocabulary: Measured) -> Column:
    zones = vocabulary.rows.filter(col("field") == "zone").select("code", "mean")
    return lit([mean for _, mean in sorted(zones.collect())])


def _encode_features(df: DataFrame, vocabulary: Measured) -> DataFrame:
    frequent_values = vocabulary.narrowed_to(vocabulary.rows.filter(~col("is_pool")))
    df, codes = FeatureLookup(frequent_values, "code").attach(df, _ENCODED_FIELDS)
    for name, code in zip(_ENCODED_FIELDS, codes):
        code = coalesce(code, lit(vocabulary.statistics[f"{name}_other"]))
        nominal_attr = {
            "type": "nominal",
            "num_vals": max(vocabulary.statistics[f"{name}_codes"], 2),
        }
        df = df.select(
            "*", code.alias(f"{name}_code", metadata={"ml_attr": nominal_attr})
        )
    return df.withColumns(
        {f"zone_bit_{bit}": bit_get("zone_code", lit(bit)) for bit in range(MAX_DEPTH)}
    )


def _fit_tree_pipeline(encoded_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regressor = DecisionTreeRegressor(
        maxDepth=MAX_DEPTH, maxBins=2**MAX_DEPTH, weightCol="n", seed=0
    )
    return PipelineModel([assembler, regressor.fit(assembler.transform(encoded_df))])
