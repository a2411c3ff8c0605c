"""Clean saved zone features, fit the zone sales model, validate it and report its errors."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislecast.learning.models import ZONE_MODEL, FittedModels, LinearModel, load_model
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import FULL_DESCENT, HOLDOUT_DESCENT, Descent
from aislecast.learning.validation import RepeatedHoldout
from aislecast.operators.cleaning import DEFAULT_RULES, CleaningRules, ZoneCleaning
from aislecast.operators.evaluation import (
    ALL_ZONES,
    compute_errors_by_scope,
    build_prediction_series,
    summarize_relative_errors,
)
from aislecast.operators.histograms import compute_fit_charts, compute_histogram
from aislecast.schemas import ZONE_FEATURES, ZONE_FIELDS
from aislecast.sources.folders import Paths
from aislecast.sources.tables import single_row_df, read_input, write_parquet

_log = logging.getLogger(__name__)


def load_zone_cleaning(
    spark: SparkSession, features: Paths, rules: CleaningRules = DEFAULT_RULES
) -> ZoneCleaning:
    """Load saved features for any number of months into one ``ZoneCleaning`` with ``rules``."""
    return ZoneCleaning(read_input(spark, features, ZONE_FEATURES), rules)


def clean_zone_features(
    spark: SparkSession,
    features: Paths,
    output: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Standardize zone sales and remove sparse zones, denylisted zones and high outliers.

    Writes ``cleaned``, which is returned, and ``label_scale``: the mean and standard deviation
    needed to convert z-scores back to sales.
    """
    cleaning = load_zone_cleaning(spark, features, rules)
    scale_cols = {
        "label_mean": lit(cleaning.scale.mean),
        "label_std": lit(cleaning.scale.std),
    }
    single_row_df(spark).withColumns(scale_cols).write.parquet(f"{output}/label_scale")
    cleaned = cleaning.kept_rows().select("feature_id", *ZONE_FIELDS, "z")
    return write_parquet(cleaned, f"{output}/cleaned")


@dataclass(frozen=True)
class ZoneTraining:
    """A saved zone model, its training rows with actual and predicted sales, and their errors."""

    model: LinearModel
    predictions: DataFrame
    errors: DataFrame


def train_zone_model(
    spark: SparkSession,
    features: Paths,
    output: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    descent: Descent = FULL_DESCENT,
) -> ZoneTraining:
    """Clean zone sales and fit the zone model on all remaining rows.

    Writes ``model`` and ``training_error``, one row of relative errors on the original label scale.
    """
    model, predictions = _fit_and_score(
        load_zone_cleaning(spark, features, rules), descent, output
    )
    errors = write_parquet(
        summarize_relative_errors(predictions), f"{output}/training_error"
    )
    if _log.isEnabledFor(logging.INFO):
        summary = errors.first()
        _log.info(
            "%s rows, mean relative error %s", summary.n_scored, summary.error_vs_actual
        )
    return ZoneTraining(model, predictions, errors)


def report_zone_errors(
    spark: SparkSession,
    features: Paths,
    output: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    descent: Descent = FULL_DESCENT,
) -> ZoneTraining:
    """Fit the zone model and report its errors overall, by zone and by day.

    Writes ``model``, ``predictions`` and ``errors``.
    """
    model, predictions = _fit_and_score(
        load_zone_cleaning(spark, features, rules), descent, output
    )
    predictions = write_parquet(predictions, f"{output}/predictions")
    errors = write_parquet(compute_errors_by_scope(predictions), f"{output}/errors")
    return ZoneTraining(model, predictions, errors)


@dataclass(frozen=True)
class ZoneDiagnostics:
    """Diagnostic tables for the zone model, each saved in the subfolder of the same name."""

    predictions: DataFrame
    charts: DataFrame
    bin_edges: DataFrame


def diagnose_zone_model(
    spark: SparkSession,
    features: Paths,
    output: str,
    *,
    zone: str | None | object = ALL_ZONES,
    rules: CleaningRules = DEFAULT_RULES,
    descent: Descent = FULL_DESCENT,
) -> ZoneDiagnostics:
    """Fit the zone model and build diagnostic chart data from its in-sample predictions.

    Writes ``model``, ``predictions``, ``bin_edges`` and ``charts``. The charts are ``residuals``,
    a histogram; ``scatter``, binned actual vs. predicted sales; and ``series``, the time series
    for all zones or only the given ``zone``.
    """
    _, predictions = _fit_and_score(
        load_zone_cleaning(spark, features, rules), descent, output
    )
    predictions = write_parquet(predictions, f"{output}/predictions")
    bins, bin_edges = compute_fit_charts(predictions)
    series = build_prediction_series(predictions, zone).selectExpr(
        "'series' AS chart",
        "zone",
        "row_no AS x",
        "int(NULL) AS y",
        "1L AS n_rows",
        "actual AS mean_actual",
        "predicted AS mean_predicted",
    )
    charts = write_parquet(
        series.unionByName(bins, allowMissingColumns=True), f"{output}/charts"
    )
    return ZoneDiagnostics(
        predictions, charts, write_parquet(bin_edges, f"{output}/bin_edges")
    )


@dataclass(frozen=True)
class ZoneValidation:
    """Row-level predictions, weights and aggregate test errors from repeated holdout validation."""

    predictions: DataFrame
    weights: DataFrame
    test_errors: DataFrame
    error_histogram: DataFrame


def validate_zone_model(
    spark: SparkSession,
    features: Paths,
    output: str,
    *,
    seed: int,
    repeats: int = 5,
    rules: CleaningRules = DEFAULT_RULES,
    descent: Descent = HOLDOUT_DESCENT,
) -> ZoneValidation:
    """Fit and evaluate the zone model on repeated random 70/30 train/test splits.

    Writes ``models`` (named by split number), ``test_errors`` and ``error_histogram``.
    """
    cleaning = load_zone_cleaning(spark, features, rules)
    holdout = RepeatedHoldout(
        cleaning.kept_rows(), ZONE_FIELDS, "z", seed, repeats, descent
    )
    holdout.models.save(f"{output}/models", cleaning.scale)
    errors = write_parquet(holdout.test_errors(), f"{output}/test_errors")
    histogram = write_parquet(
        compute_histogram(errors, col("test_error")), f"{output}/error_histogram"
    )
    return ZoneValidation(
        holdout.predictions_with(errors), holdout.weights(), errors, histogram
    )


def _fit_and_score(
    cleaning: ZoneCleaning, descent: Descent, output: str
) -> tuple[LinearModel, DataFrame]:
    cleaned = cleaning.kept_rows()
    fitted_weights = descent.fit(
        Moments.of(cleaned, ZONE_FIELDS, lit(ZONE_MODEL), label="z")
    )
    FittedModels(fitted_weights, ZONE_FIELDS).save(f"{output}/model", cleaning.scale)
    model = load_model(cleaned.sparkSession, f"{output}/model", ZONE_MODEL)
    return model, model.score(cleaned).select(
        "feature_id", *ZONE_FIELDS, "actual", "predicted"
    )
