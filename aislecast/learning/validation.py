"""Model validation: repeated holdout, backtesting and ridge penalty search."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    var_pop,
    when,
    xxhash64,
)

from aislecast.functions import losses
from aislecast.functions.dates import year_month_number
from aislecast.learning.models import FittedModels
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import (
    DEPLOYED_DESCENT,
    HOLDOUT_DESCENT,
    Descent,
    LeastSquares,
    loss_curves,
)
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint_and_measure

TRAIN, TEST = "train", "test"
_HASH_BUCKETS = 2**32
# Test errors within this tolerance differ only by solver rounding and count as tied.
_TIE_TOLERANCE = 1e-8


def assign_random_split(
    keys: Sequence[str], seed: int, weights: tuple[float, float] = (7, 3)
) -> Column:
    """Assign each row to ``train`` or ``test`` with probability proportional to ``weights``.

    The assignment is a hash of the seed and the row's keys. Unlike ``randomSplit``, it does not
    depend on row order or partitioning, so it is deterministic across task retries.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"shares must not be negative or both zero, got {weights}")
    bucket = pmod(xxhash64(lit(seed).cast("long"), *keys), lit(_HASH_BUCKETS))
    return when(bucket < _HASH_BUCKETS * weights[0] / sum(weights), TRAIN).otherwise(
        TEST
    )


class RepeatedHoldout:
    """Fits one model per independent random split and scores it on the training and test sets.

    Unlike k-fold cross-validation, a row may be in several test sets or in none. All splits are
    aggregated in one pass and use the full vocabulary, so test rows never have unseen values.
    """

    def __init__(
        self,
        examples: DataFrame,
        fields: Sequence[str],
        label: str,
        seed: int,
        repeats: int = 5,
        descent: Descent = HOLDOUT_DESCENT,
    ):
        self._label = label
        # Newly extracted rows have no feature_id, so also hash the field values to distinguish them.
        self._sides = (
            examples.select("feature_id", *fields, label)
            .withColumn("model", explode(sequence(lit(1), lit(repeats))))
            .withColumn(
                "side", assign_random_split(["model", "feature_id", *fields], seed)
            )
        )
        moments = Moments.of(
            self._sides, fields, col("model"), label, col("side") == TRAIN
        )
        self.models = FittedModels(descent.fit(moments), fields)

    def weights(self) -> DataFrame:
        """Return each split's weights and intercept, keyed by ``round_no``."""
        return self.models.table.rows.selectExpr(
            "model AS round_no", "field", "value", "weight"
        )

    def predictions(self) -> DataFrame:
        """Return one row per example and split, with its ``side`` and ``predicted`` label."""
        return self.models.predict(self._sides).selectExpr(
            "model AS round_no",
            "feature_id",
            self._label,
            "side",
            "prediction AS predicted",
        )

    def test_errors(self) -> DataFrame:
        """Return each split's mean test error, measured against the prediction."""
        error = losses.error_vs_predicted(col(self._label), col("prediction"))
        test_predictions = self.models.predict(self._sides.filter(col("side") == TEST))
        by_split = test_predictions.groupBy(col("model").alias("round_no"))
        return by_split.agg(avg(error).alias("test_error"))

    def predictions_with(self, test_errors: DataFrame) -> DataFrame:
        """Return ``predictions`` joined with the test error of each row's split."""
        return lookup(
            self.predictions(), checkpoint_and_measure(test_errors), ["round_no"]
        )


def weight_stability(weights: DataFrame) -> DataFrame:
    """Return each feature weight's mean, standard deviation and sign consistency across splits."""
    return weights.groupBy("field", "value").agg(
        avg("weight").alias("mean_weight"),
        stddev_pop("weight").alias("weight_std"),
        ((F.min("weight") > 0) | (F.max("weight") < 0)).alias("keeps_sign"),
    )


def compare_descents(
    examples: DataFrame, fields: Sequence[str], settings: Mapping[str, Descent]
) -> DataFrame:
    """Return the loss curve of each named solver setting, using a single scan of the input."""
    fitted = Descent.fit_variants(Moments.of(examples, fields, lit(0)), settings)
    return loss_curves(fitted).withColumnRenamed("model", "setting")


def backtest(
    examples: DataFrame, fields: Sequence[str], descent: Descent = DEPLOYED_DESCENT
) -> DataFrame:
    """Evaluate each month after the first with a model trained on all earlier months.

    Moments are additive, so they are computed once per month and summed for each training window.
    ``baseline_rmse`` is the error of predicting the mean training label.
    """
    monthly_moments = Moments.of(examples, fields, year_month_number())
    months = lit(collect_months(monthly_moments)).cast("array<int>")
    train_moments = monthly_moments.pooled_into(
        F.filter(months, lambda month: month > col("model"))
    )
    models = FittedModels(descent.fit(train_moments), fields)

    label = col("label")
    prediction = col("prediction")
    scored = models.predict(
        examples.withColumn("model", year_month_number()), unseen_weight=0.0
    )
    test_metrics = scored.groupBy("model", "year", "month", "iterations").agg(
        count("*").alias("n_test"),
        sqrt(avg(losses.squared_error(label, prediction))).alias("rmse"),
        avg(losses.absolute_error(label, prediction)).alias("mae"),
        avg(label).alias("mean"),
        var_pop(label).alias("variance"),
    )
    return test_metrics.join(train_moments.totals(), "model").selectExpr(
        "year",
        "month",
        "n AS n_train",
        "n_test",
        "iterations",
        "rmse",
        "mae",
        "sqrt(variance + pow(mean - label_sum / n, 2)) AS baseline_rmse",
    )


def collect_months(monthly_moments: Moments) -> list[int]:
    """Collect the months covered by the per-month moments, in ascending order."""
    return sorted(
        month for (month,) in monthly_moments.totals().select("model").collect()
    )


def split_by_latest_month(examples: DataFrame) -> DataFrame:
    """Add a ``side`` column: ``test`` for the latest month and ``train`` for all other rows."""
    latest_month = examples.agg(F.max(year_month_number())).first()[0]
    return examples.withColumn(
        "side", when(year_month_number() == latest_month, TEST).otherwise(TRAIN)
    )


def search_penalties(
    examples: DataFrame, fields: Sequence[str], label: str, penalties: Sequence[float]
) -> DataFrame:
    """Fit a ridge model per penalty and flag the lowest RMSE on the latest month as ``best``.

    Ties are broken in favour of the larger penalty.
    """
    split_examples = split_by_latest_month(examples)
    is_train = col("side") == TRAIN
    moments = Moments.of(split_examples.filter(is_train), fields, lit(0), label)
    penalties = [float(penalty) for penalty in penalties]
    models = FittedModels(
        LeastSquares(intercept=True).fit_penalties(moments, penalties), fields
    )

    scored = models.predict(
        split_examples.withColumn("model", explode(lit(penalties))), 0.0
    )
    error = losses.squared_error(col(label), col("prediction"))
    metrics = scored.groupBy(col("model").alias("penalty")).agg(
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
        sqrt(avg(when(is_train, error))).alias("train_rmse"),
        sqrt(avg(when(~is_train, error))).alias("test_rmse"),
    )
    global_window = Window.partitionBy()
    is_tied = (
        col("test_rmse") <= F.min("test_rmse").over(global_window) + _TIE_TOLERANCE
    )
    with_ties = metrics.withColumn("tied", when(is_tied, col("penalty")))
    is_best = col("penalty") == F.max("tied").over(global_window)
    return with_ties.withColumn("best", is_best).drop("tied")
