"""Train conversion models on saved features. Each job returns results from the reloaded model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislecast.errors import raise_if_not_empty
from aislecast.learning.models import (
    CONVERSION_MODEL,
    FittedModels,
    LinearModel,
    load_model,
    load_weights,
    read_all_weights,
)
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import DEPLOYED_DESCENT, Descent, LeastSquares
from aislecast.learning.tree import MIN_SHARE, TreeModel, fit_tree
from aislecast.learning.validation import TRAIN, split_by_latest_month
from aislecast.learning.vocabulary import FEATURE_KEY
from aislecast.operators.cleaning import filter_finite_labels
from aislecast.operators.joins import lookup
from aislecast.schemas import CONVERSION_FEATURES, CONVERSION_FIELDS
from aislecast.sources.folders import Paths
from aislecast.sources.tables import read_input


def read_examples(spark: SparkSession, features: Paths) -> DataFrame:
    """Read saved conversion features, keeping only rows with a finite label."""
    return filter_finite_labels(read_input(spark, features, CONVERSION_FEATURES))


def train_conversion_model(
    spark: SparkSession,
    features: Paths,
    model_folder: str,
    *,
    iterations: int = DEPLOYED_DESCENT.iterations,
    step: float = DEPLOYED_DESCENT.step,
) -> LinearModel:
    """Fit the production conversion model with gradient descent."""
    descent = replace(DEPLOYED_DESCENT, iterations=iterations, step=step)
    return _save_and_reload_model(
        descent.fit(_compute_moments(spark, features)), model_folder
    )


def train_converged_model(
    spark: SparkSession, features: Paths, model_folder: str
) -> LinearModel:
    """Fit the conversion model to convergence with the least-squares solver."""
    return _save_and_reload_model(
        LeastSquares().fit(_compute_moments(spark, features)), model_folder
    )


def retrain_conversion_model(
    spark: SparkSession,
    features: Paths,
    old_folder: str,
    new_folder: str,
    *,
    iterations: int = DEPLOYED_DESCENT.iterations,
    step: float = DEPLOYED_DESCENT.step,
) -> DataFrame:
    """Retrain a conversion model on new rows, warm-starting from its saved weights.

    New zones and groups are added to the vocabulary with an initial weight of 0. ``old_folder`` is
    not modified. Returns the old and new weight of each feature.
    """
    weights = load_weights(spark, old_folder, CONVERSION_MODEL)
    if weights.n_rows == 0:
        raise LookupError(f"{old_folder} has no model {CONVERSION_MODEL!r}")
    old_model = LinearModel(CONVERSION_MODEL, CONVERSION_FIELDS, weights, intercept=0.0)
    descent = replace(DEPLOYED_DESCENT, iterations=iterations, step=step)
    new_model = _save_and_reload_model(
        descent.fit(_compute_moments(spark, features), old_model.as_start()), new_folder
    )
    old_weights = old_model.weights.rows.select(
        *FEATURE_KEY, col("weight").alias("old_weight")
    )
    comparison = lookup(
        new_model.weight_table(),
        old_model.weights.narrowed_to(old_weights),
        FEATURE_KEY,
    )
    return comparison.select(*FEATURE_KEY, "old_weight", "weight", "iterations")


def train_store_models(
    spark: SparkSession,
    features: Paths,
    model_folder: str,
    *,
    descent: Descent = DEPLOYED_DESCENT,
) -> DataFrame:
    """Fit one conversion model per store, each saved under its store id."""
    examples = read_examples(spark, features)
    raise_if_not_empty(
        examples.filter(col("store_id").isNull()), "some feature rows have no store_id"
    )
    fitted_weights = descent.fit_each(examples, CONVERSION_FIELDS, col("store_id"))
    FittedModels(fitted_weights, CONVERSION_FIELDS).save(model_folder)
    store_id = col("model").cast("long").alias("store_id")
    return read_all_weights(spark, model_folder).select(
        store_id, *FEATURE_KEY, "weight", "iterations"
    )


def train_tree_model(
    spark: SparkSession,
    features: Paths,
    model_folder: str,
    *,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Fit a regression tree to conversion rates, holding out the latest month.

    Returns every row with its train/test assignment (``side``) and prediction. If there is no
    earlier month to train on, no model is saved.
    """
    split_examples = split_by_latest_month(read_examples(spark, features))
    tree = fit_tree(split_examples.filter(col("side") == TRAIN), min_share)
    if tree is None:
        return split_examples.limit(0).withColumn(
            "prediction", lit(None).cast("double")
        )
    tree.save(model_folder)
    return TreeModel.load(spark, model_folder).predict(split_examples)


def _compute_moments(spark: SparkSession, features: Paths) -> Moments:
    return Moments.of(
        read_examples(spark, features), CONVERSION_FIELDS, lit(CONVERSION_MODEL)
    )


def _save_and_reload_model(fitted_weights: DataFrame, model_folder: str) -> LinearModel:
    FittedModels(fitted_weights, CONVERSION_FIELDS).save(model_folder)
    return load_model(fitted_weights.sparkSession, model_folder, CONVERSION_MODEL)
