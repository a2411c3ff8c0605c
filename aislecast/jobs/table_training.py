"""Train the production linear model on any table, with configurable label and feature columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from aislecast.errors import BadInputError, require_columns
from aislecast.learning.kernels import INTERCEPT
from aislecast.learning.models import FittedModels, LinearModel, load_model
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import DEPLOYED_DESCENT
from aislecast.operators.cleaning import filter_finite_labels
from aislecast.sources.folders import Paths, as_path_list

TABLE_MODEL = "table"
_RESERVED_NAMES = (INTERCEPT, "prediction")


def train_table_model(
    spark: SparkSession,
    features: DataFrame | Paths,
    model_folder: str,
    *,
    label: str | None = None,
    fields: Sequence[str] | None = None,
    iterations: int = DEPLOYED_DESCENT.iterations,
    step: float = DEPLOYED_DESCENT.step,
) -> LinearModel:
    """Fit and save the production linear model for any numeric label and any feature columns.

    By default the label is the last column and all others are features. All features are treated
    as categorical, and rows without a finite label are dropped. Returns the reloaded model.
    """
    df = (
        features
        if isinstance(features, DataFrame)
        else spark.read.parquet(*as_path_list(features))
    )
    label = label or df.columns[-1]
    fields = list(
        dict.fromkeys(fields or [name for name in df.columns if name != label])
    )
    require_columns(df.schema, [label, *fields], "the feature table")
    if not fields or any(name in (label, *_RESERVED_NAMES) for name in fields):
        raise BadInputError(
            f"name at least one feature, none of {(label, *_RESERVED_NAMES)}"
        )

    # Alias features to avoid internal name collisions. Keep "month" so it gets all 12 categories.
    alias_to_field = {
        name if name == "month" else f"field_{i}": name for i, name in enumerate(fields)
    }
    aliased = df.select([f"`{name}`" for name in (*fields, label)]).toDF(
        *alias_to_field, "label"
    )
    if not isinstance(aliased.schema["label"].dataType, NumericType):
        raise BadInputError(f"the label {label!r} is not numeric")
    examples = filter_finite_labels(
        aliased.withColumn("label", col("label").cast("double"))
    )

    descent = replace(DEPLOYED_DESCENT, iterations=iterations, step=step)
    fitted_weights = descent.fit(
        Moments.of(examples, list(alias_to_field), lit(TABLE_MODEL))
    )
    FittedModels(fitted_weights.replace(alias_to_field, subset="field"), fields).save(
        model_folder, label=label
    )
    return load_model(spark, model_folder, TABLE_MODEL)
