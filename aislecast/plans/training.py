"""Training and validation of the conversion model and the zone sales model."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs import conversion_training, zone_training
from aislecast.jobs.chains import snapshots_to_zone_report
from aislecast.jobs.promotion import promote_conversion_model
from aislecast.jobs.table_training import train_table_model
from aislecast.learning import validation
from aislecast.learning.solvers import DEPLOYED_DESCENT, FULL_DESCENT, HOLDOUT_DESCENT
from aislecast.plans.inputs import (
    CHAIN_CLEANING_RULES,
    QUARTER,
    SEED,
    read_conversion_examples,
    get_snapshot_source,
    build_zone_cleaning,
)
from aislecast.schemas import CONVERSION_FIELDS, ZONE_FIELDS
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import table_path

PENALTIES = (0.001, 0.01, 0.1, 0.8)


def _conversion_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return (
        table_path(data_dir, "conversion_history"),
        f"{create_scratch_folder(spark)}/model",
    )


def _zone_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "zone_history"), create_scratch_folder(spark)


def train_conversion_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the deployed conversion model by gradient descent, save it and return its weights."""
    features_path, model_dir = _conversion_paths(spark, data_dir)
    return conversion_training.train_conversion_model(
        spark, features_path, model_dir
    ).weight_table()


def least_squares_conversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the conversion model to convergence and return each row's fitted rate."""
    features_path, model_dir = _conversion_paths(spark, data_dir)
    model = conversion_training.train_converged_model(spark, features_path, model_dir)
    predictions = model.predict(read_conversion_examples(spark, data_dir))
    return predictions.select("feature_id", "label", "prediction")


def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved conversion model with new rows, adding new zones and groups to it."""
    features_path, model_dir = _conversion_paths(spark, data_dir)
    return conversion_training.retrain_conversion_model(
        spark, features_path, data_dir, model_dir
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the conversion model, compare it with the saved one and publish the better model."""
    features_path = table_path(data_dir, "conversion_history")
    output_dir = create_scratch_folder(spark)
    return promote_conversion_model(spark, features_path, data_dir, output_dir)


def train_chosen_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logged sales by store, zone, month and weekday, save the model and return its weights."""
    log_path = table_path(data_dir, "prediction_log")
    model_dir = f"{create_scratch_folder(spark)}/model"
    fields = ["store_id", "zone", "month", "day_of_week"]
    return train_table_model(
        spark, log_path, model_dir, label="actual", fields=fields
    ).weight_table()


def per_store_conversion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the deployed conversion model separately for every store."""
    return conversion_training.train_store_models(
        spark, *_conversion_paths(spark, data_dir)
    )


def tree_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree to conversion rates and predict the latest month."""
    predictions = conversion_training.train_tree_model(
        spark, *_conversion_paths(spark, data_dir)
    )
    return predictions.select("feature_id", "label", "side", "prediction")


def descent_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training loss curves to compare convergence of three gradient descent configs."""
    solver_configs = {
        "deployed": DEPLOYED_DESCENT,
        "full": FULL_DESCENT,
        "holdout": HOLDOUT_DESCENT,
    }
    examples = read_conversion_examples(spark, data_dir)
    return validation.compare_descents(examples, CONVERSION_FIELDS, solver_configs)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model on each month, training on all preceding months."""
    return validation.backtest(
        read_conversion_examples(spark, data_dir), CONVERSION_FIELDS
    )


def _run_zone_training(
    spark: SparkSession, data_dir: str
) -> zone_training.ZoneTraining:
    features_path, output_dir = _zone_paths(spark, data_dir)
    return zone_training.train_zone_model(
        spark, features_path, output_dir, rules=CHAIN_CLEANING_RULES
    )


def train_zone_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean zone sales, fit a linear model with an intercept, save it and return its weights."""
    return _run_zone_training(spark, data_dir).model.weight_table(with_intercept=True)


def zone_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone model's mean relative training errors, with and without outlier errors."""
    return _run_zone_training(spark, data_dir).errors


def zone_error_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, fit and score zone sales; report the relative error overall, by zone and by day."""
    features_path, output_dir = _zone_paths(spark, data_dir)
    return zone_training.report_zone_errors(
        spark, features_path, output_dir, rules=CHAIN_CLEANING_RULES
    ).errors


def zone_fit_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the zone model and generate residual, scatter and per-zone time series plots."""
    features_path, output_dir = _zone_paths(spark, data_dir)
    return zone_training.diagnose_zone_model(
        spark, features_path, output_dir, rules=CHAIN_CLEANING_RULES
    ).charts


def snapshots_to_zone_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a zone model on the quarter's snapshots and report actual and predicted sales."""
    source = get_snapshot_source(data_dir)
    work_dir = create_scratch_folder(spark)
    return snapshots_to_zone_report(
        spark, source, work_dir, rules=CHAIN_CLEANING_RULES, **QUARTER
    )


def _run_zone_validation(
    spark: SparkSession, data_dir: str, seed: int
) -> zone_training.ZoneValidation:
    features_path, output_dir = _zone_paths(spark, data_dir)
    return zone_training.validate_zone_model(
        spark, features_path, output_dir, seed=seed, rules=CHAIN_CLEANING_RULES
    )


def zone_holdout_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the zone model's row-level predictions for five independent random 70/30 splits."""
    return _run_zone_validation(spark, data_dir, seed).predictions


def holdout_error_histogram(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a ten-bin histogram of the five holdout errors to show their spread."""
    return _run_zone_validation(spark, data_dir, seed).error_histogram


def holdout_weights(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the weights of each of the five holdout fits, by feature value."""
    cleaned_features = build_zone_cleaning(spark, data_dir).kept_rows()
    return validation.RepeatedHoldout(
        cleaned_features, ZONE_FIELDS, "z", seed
    ).weights()


def holdout_weight_stability(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute each weight's mean, standard deviation and sign stability across holdout fits."""
    return validation.weight_stability(holdout_weights(spark, data_dir, seed))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the zone model's regularization strength using its error on the latest month."""
    cleaned_features = build_zone_cleaning(spark, data_dir).kept_rows()
    return validation.search_penalties(cleaned_features, ZONE_FIELDS, "z", PENALTIES)
