"""Retrain the conversion model and promote it only if it outperforms the production model."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, grouping, lit, sqrt, when

from aislecast.functions.losses import squared_error
from aislecast.jobs.conversion_training import read_examples
from aislecast.learning.models import (
    CONVERSION_MODEL,
    FittedModels,
    copy_model,
    load_model,
)
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import DEPLOYED_DESCENT, Descent
from aislecast.learning.validation import TEST, TRAIN, split_by_latest_month
from aislecast.schemas import CONVERSION_FIELDS
from aislecast.sources.folders import Paths
from aislecast.sources.tables import write_parquet

SAVED, CANDIDATE = "saved", "candidate"

_log = logging.getLogger(__name__)


def promote_conversion_model(
    spark: SparkSession,
    features: Paths,
    model_folder: str,
    output: str,
    *,
    margin: float = 1e-6,
    descent: Descent = DEPLOYED_DESCENT,
) -> DataFrame:
    """Evaluate a newly fitted candidate against the production model on the latest month.

    Writes ``candidate``, fitted on the earlier months; ``comparison``, both models' RMSE overall
    and per zone, which is returned; and ``model``, the overall winner exactly as evaluated.
    The candidate must reduce RMSE by more than ``margin``. With no earlier months, the comparison
    is skipped and the production model is retained. ``model_folder`` is not modified.
    """
    folders = {SAVED: model_folder, CANDIDATE: f"{output}/candidate"}
    models = {SAVED: load_model(spark, model_folder, CONVERSION_MODEL)}
    split_examples = split_by_latest_month(read_examples(spark, features))
    train, test = (
        split_examples.filter(col("side") == split) for split in (TRAIN, TEST)
    )
    moments = Moments.of(train, CONVERSION_FIELDS, lit(CONVERSION_MODEL))
    FittedModels(descent.fit(moments), CONVERSION_FIELDS).save(folders[CANDIDATE])
    models[CANDIDATE] = load_model(spark, folders[CANDIDATE], CONVERSION_MODEL)

    def add_squared_error(df: DataFrame, model_name: str) -> DataFrame:
        scored = models[model_name].predict(df, unseen_weight=0.0)
        return scored.withColumn(
            model_name, squared_error(col("label"), col("prediction"))
        )

    scored = reduce(
        add_squared_error, models, test if moments.max_rows else test.limit(0)
    )
    scope = when(grouping("zone") == 1, "all").otherwise("zone").alias("scope")
    rmse_cols = [sqrt(avg(name)).alias(f"{name}_rmse") for name in models]
    errors = scored.rollup("zone").agg(scope, count("*").alias("n_test"), *rmse_cols)
    is_better = col("candidate_rmse") < col("saved_rmse") - margin
    winner_col = when(is_better, CANDIDATE).otherwise(SAVED).alias("winner")
    comparison = errors.select(
        "scope", "zone", "n_test", "saved_rmse", "candidate_rmse", winner_col
    )
    comparison = write_parquet(comparison, f"{output}/comparison")

    overall = comparison.filter(col("scope") == "all").first()
    winner = overall.winner if overall else SAVED
    _log.info("publishing the %s model", winner)
    copy_model(spark, folders[winner], CONVERSION_MODEL, f"{output}/model")
    return comparison
