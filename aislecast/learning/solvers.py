"""Fit linear models by fixed-schedule gradient descent or by solving to convergence.

A fit result is a DataFrame of ``model``, ``field``, ``value``, ``weight`` and ``iterations``. Each
model has an intercept row that stores the loss ``curve``; its weight is 0 if there is no intercept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, xxhash64

from aislecast.learning import kernels, large_models
from aislecast.learning.moments import Moments
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import Measured, checkpoint_and_measure
from aislecast.session import get_task_row_limit, compute_task_count

cloudpickle.register_pickle_by_value(kernels)

_FIT_RESULT_SCHEMA = "field string, value string, weight double, iterations int, curve array<array<double>>"


class _SolverMethod(NamedTuple):
    """The single-task and distributed implementations of a solver."""

    in_one_task: Callable[..., pa.Table]
    across_cluster: Callable[[DataFrame, large_models.SettingsByModel], DataFrame]


_GRADIENT_DESCENT = _SolverMethod(
    kernels.gradient_descent, large_models.gradient_descent
)
_CONJUGATE_GRADIENT = _SolverMethod(
    kernels.conjugate_gradient, large_models.conjugate_gradient
)


@dataclass(frozen=True)
class Descent:
    """Full-batch gradient descent, with the same results as MLlib's LinearRegressionWithSGD.

    Weights are initialized to 0 and the intercept, if any, to 1. Iteration t subtracts
    ``step / sqrt(t)`` times the gradient. From the second iteration on, training stops once the
    update norm is below ``tolerance * max(norm(weights), 1)``.
    """

    iterations: int
    step: float
    intercept: bool = False
    tolerance: float = 0.001

    def fit(
        self, moments: Moments, initial_weights: Measured | None = None
    ) -> DataFrame:
        """Fit every model in ``moments``, warm-starting from ``initial_weights`` if given."""
        if initial_weights is None:
            moments = moments.with_cold_start(intercept=float(self.intercept))
        else:
            moments = moments.with_warm_start(initial_weights)
        settings = asdict(self)
        return _solve(moments, _GRADIENT_DESCENT, lambda model: settings)

    @staticmethod
    def fit_variants(moments: Moments, variants: Mapping[str, "Descent"]) -> DataFrame:
        """Fit all variants on the same moments at once, naming each model after its variant."""
        settings = {name: asdict(descent) for name, descent in variants.items()}
        has_intercept = col("model").isin(
            [name for name in variants if variants[name].intercept]
        )
        replicated = moments.pooled_into(lit(list(variants)))
        return _solve(
            replicated.with_cold_start(has_intercept.cast("double")),
            _GRADIENT_DESCENT,
            settings.get,
        )

    def fit_each(
        self,
        examples: DataFrame,
        fields: Sequence[str],
        model: Column,
        few_rows: int = 10_000,
    ) -> DataFrame:
        """Fit one model per value of ``model``, optimized for many, mostly small models.

        Models with at most ``few_rows`` rows are fitted from their raw rows in a single task, as
        their moments would be no smaller. Only larger models are aggregated to moments first.
        """
        df = examples.select(model.alias("model"), *fields, "label")
        row_counts = checkpoint_and_measure(
            df.groupBy("model").count(), total=F.sum("count"), most=F.max("count")
        )
        n_partitions = compute_task_count(
            df.sparkSession, row_counts.statistics["total"] or 0, rows_per_task=1000
        )
        settings = asdict(self)
        initial_intercept = float(self.intercept)

        def fit_from_rows(small_models_df: DataFrame) -> DataFrame:
            def fit_model(table: pa.Table) -> pa.Table:
                return kernels.gradient_descent(
                    kernels.from_rows(table, fields, initial_intercept), **settings
                )

            return _fit_small_models(small_models_df, n_partitions, fit_model)

        if (row_counts.statistics["most"] or 0) <= few_rows:
            return fit_from_rows(df)
        large_keys = row_counts.narrowed_to(
            row_counts.rows.filter(col("count") > few_rows)
        )
        moments = Moments.of(
            lookup(df, large_keys, ["model"], "semi"), fields, col("model")
        )
        return fit_from_rows(lookup(df, large_keys, ["model"], "anti")).unionByName(
            self.fit(moments)
        )


@dataclass(frozen=True)
class LeastSquares:
    """Minimize the mean squared error plus ``penalty`` times the sum of the squared weights.

    The intercept is not penalized. Without a penalty the fitted values are unique but the weights
    are not, because each field's one-hot features sum to one. Fitting fails if it has not
    converged to ``tolerance`` within ``iterations``.
    """

    penalty: float = 0.0
    intercept: bool = False
    iterations: int = 1000
    tolerance: float = 1e-10

    def fit(self, moments: Moments) -> DataFrame:
        """Fit every model in ``moments`` with the conjugate gradient method."""
        settings = asdict(self)
        return _solve(
            moments.with_cold_start(intercept=0.0),
            _CONJUGATE_GRADIENT,
            lambda model: settings,
        )

    def fit_penalties(self, moments: Moments, penalties: Sequence[float]) -> DataFrame:
        """Fit the same moments with several penalties at once, using each as its model's key."""
        settings = {
            penalty: asdict(self) | {"penalty": penalty} for penalty in penalties
        }
        replicated = moments.pooled_into(lit(list(settings)))
        return _solve(
            replicated.with_cold_start(intercept=0.0), _CONJUGATE_GRADIENT, settings.get
        )


# Hyperparameters for the production conversion model, the zone model and its holdout fits.
DEPLOYED_DESCENT = Descent(iterations=100, step=0.25)
FULL_DESCENT = Descent(iterations=2500, step=0.01, intercept=True)
HOLDOUT_DESCENT = Descent(iterations=2000, step=0.75, intercept=True)


def loss_curves(fitted_df: DataFrame) -> DataFrame:
    """Return the training ``rmse`` and ``change_norm`` per model and gradient descent iteration."""
    points = fitted_df.select("model", posexplode("curve").alias("done", "point"))
    return points.selectExpr(
        "model", "done + 1 AS iteration", "point[0] AS rmse", "point[1] AS change_norm"
    )


def _solve(
    moments: Moments, method: _SolverMethod, get_settings: Callable[[object], dict]
) -> DataFrame:
    """Fit each small model in a single task, and all large ones with the distributed solver."""
    df = moments.rows
    row_limit = get_task_row_limit(moments.rows.sparkSession)
    kernel = method.in_one_task
    n_partitions = compute_task_count(
        df.sparkSession, moments.max_rows, rows_per_task=50_000
    )

    def fit_model(table: pa.Table) -> pa.Table:
        return kernel(
            kernels.from_moments(table), **get_settings(table["model"][0].as_py())
        )

    if moments.max_rows <= row_limit:
        return _fit_small_models(df, n_partitions, fit_model)
    large_keys = checkpoint_and_measure(
        df.groupBy("model").count().filter(col("count") > row_limit).drop("count")
    )
    small_fits = _fit_small_models(
        lookup(df, large_keys, ["model"], "anti"), n_partitions, fit_model
    )
    if large_keys.n_rows == 0:
        return small_fits
    # Each of these models exceeds the per-task row limit, so there are few enough to collect.
    model_ids = large_keys.narrowed_to(
        large_keys.rows.withColumn("number", xxhash64("model"))
    )
    settings = {
        model_id: get_settings(model) for model, model_id in model_ids.rows.collect()
    }
    rekeyed_df = lookup(df, model_ids, ["model"], "inner").withColumn(
        "model", col("number")
    )
    large_fits = method.across_cluster(rekeyed_df, settings).withColumnRenamed(
        "model", "number"
    )
    return small_fits.unionByName(
        lookup(large_fits, model_ids, ["number"]).drop("number")
    )


def _fit_small_models(
    df: DataFrame, n_partitions: int, fit_model: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    schema = f"model {df.schema['model'].dataType.simpleString()}, {_FIT_RESULT_SCHEMA}"
    return (
        df.repartition(n_partitions, "model")
        .groupBy("model")
        .applyInArrow(fit_model, schema)
    )
