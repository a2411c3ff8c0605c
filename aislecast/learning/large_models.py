"""Distributed versions of the ``kernels`` solvers, for models too large for a single task.

The solvers use joins and aggregations to update all models in each iteration. The matrices are
partitioned once and cached. The vectors are columns of one DataFrame with a row per model and
feature, so an iteration shuffles only vector data. A few aggregates per model are collected to
the driver to control the loop.
"""

import json
import math
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from aislecast.learning.kernels import has_converged, require_convergence
from aislecast.learning.moments import OTHER_FEATURE, is_intercept
from aislecast.learning.vocabulary import FEATURE_KEY
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint, checkpoint_and_measure
from aislecast.session import get_shuffle_partitions

_ENTRIES_PER_SLICE = 2000
_STEPS_PER_CHECKPOINT = 4
_MODEL_FEATURE_KEY = ["model", *FEATURE_KEY]
_SLICE_KEY = ["model", "column", "slice"]

SettingsByModel = Mapping[int, dict]


class NormalEquationTables:
    """Distributed normal equations for models with numeric IDs.

    Holds the matrix X'X / n and ``features``, with each feature's frequency, target and initial
    weight. Matrix columns too large for one task, such as the intercept's, are split into slices.
    """

    def __init__(self, moments: DataFrame):
        sum_cols = ("n", "label_sum", "square_sum", "weight")
        moments = moments.fillna(0, list(sum_cols))
        is_diagonal = col("field") == col("other_field")
        pairs = moments.filter(~is_diagonal).select(
            *_MODEL_FEATURE_KEY, *OTHER_FEATURE, "n"
        )
        pairs = pairs.union(pairs.select("model", *OTHER_FEATURE, *FEATURE_KEY, "n"))
        occurrences = pairs.select(*_MODEL_FEATURE_KEY).unionByName(
            moments.filter(is_diagonal), allowMissingColumns=True
        )
        n_slices = ceil(count("*") / _ENTRIES_PER_SLICE).alias("n_slices")
        sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
        diagonal = checkpoint_and_measure(
            occurrences.groupBy(_MODEL_FEATURE_KEY).agg(n_slices, *sum_exprs)
        )

        totals = diagonal.rows.filter(is_intercept()).collect()
        self.mean_squares = {
            row.model: row.square_sum / row.n for row in totals if row.n
        }
        scale = lookup_by_model({row.model: 1 / max(row.n, 1) for row in totals})
        self.features = diagonal.rows.select(
            *_MODEL_FEATURE_KEY,
            "n_slices",
            (col("n") * scale).alias("frequency"),
            (col("label_sum") * scale).alias("target"),
            "weight",
        )

        other_feature_cols = [
            col(name).alias(other_name)
            for name, other_name in zip(FEATURE_KEY, OTHER_FEATURE)
        ]
        entries = pairs.union(
            diagonal.rows.select(*_MODEL_FEATURE_KEY, *other_feature_cols, "n")
        )
        slice_counts = diagonal.rows.filter("n_slices > 1").select(
            "model", *other_feature_cols, "n_slices"
        )
        entries = lookup(
            entries, diagonal.narrowed_to(slice_counts), ["model", *OTHER_FEATURE]
        )
        matrix = entries.select(
            *_MODEL_FEATURE_KEY,
            _feature_join_key(*OTHER_FEATURE),
            pmod(xxhash64(*FEATURE_KEY), coalesce("n_slices", lit(1))).alias("slice"),
            is_diagonal.alias("on_diagonal"),
            (col("n") * scale).alias("share"),
        )
        n_partitions = get_shuffle_partitions(moments.sparkSession)
        self._matrix = matrix.repartition(n_partitions, *_SLICE_KEY).persist()
        # Materialize the cache; until then, the planner does not know its partitioning.
        self._matrix.count()
        self._held: DataFrame | None = None
        self._n_steps = 0

    def with_product(self, vectors: DataFrame, column: str) -> DataFrame:
        """Multiply the matrix by the vector in ``column`` and store the result in ``product``."""
        passthrough_cols = [
            name
            for name in vectors.columns
            if name not in (*_MODEL_FEATURE_KEY, "product")
        ]
        slices = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
        factors = vectors.select(
            "model", _feature_join_key(*FEATURE_KEY), slices, *passthrough_cols
        )
        terms = self._matrix.join(factors.hint("shuffle_hash"), _SLICE_KEY)
        # Preserve each feature's other columns by reading them from its diagonal entry.
        passthrough_exprs = [
            F.sum(when(col("on_diagonal"), col(name))).alias(name)
            for name in passthrough_cols
        ]
        product = F.sum(col("share") * col(column)).alias("product")
        return terms.groupBy(_MODEL_FEATURE_KEY).agg(*passthrough_exprs, product)

    def step(
        self, vectors: DataFrame, column: str, **sums: Column
    ) -> tuple[DataFrame, dict[int, Row]]:
        """Run ``with_product``, cache the result for the next step and collect per-model sums."""
        self._n_steps += 1
        product_df = self.with_product(vectors, column)
        product_df = (
            product_df.persist()
            if self._n_steps % _STEPS_PER_CHECKPOINT
            else checkpoint(product_df)
        )
        sums_by_model = collect_sums_by_model(product_df, **sums)
        self._release(then_hold=product_df)
        return product_df, sums_by_model

    def close(self) -> None:
        """Unpersist the cached matrix and vectors."""
        self._release(then_hold=None)
        self._matrix.unpersist()

    def _release(self, then_hold: DataFrame | None) -> None:
        if self._held is not None:
            self._held.unpersist()
        self._held = then_hold


def lookup_by_model(values: Mapping[int, object], data_type: str = "double") -> Column:
    """Return a column that looks up each row's ``model`` in ``values``."""
    value_map = from_json(lit(json.dumps(values)), f"map<string, {data_type}>")
    return try_element_at(value_map, col("model").cast("string"))


def collect_sums_by_model(vectors: DataFrame, **sums: Column) -> dict[int, Row]:
    """Sum each named expression by model and collect the results to the driver."""
    sums_df = vectors.groupBy("model").agg(
        *[F.sum(term).alias(name) for name, term in sums.items()]
    )
    return {row.model: row for row in sums_df.collect()}


def gradient_descent(moments: DataFrame, settings: SettingsByModel) -> DataFrame:
    """Run full-batch gradient descent on the squared error. Finished models use step size 0."""
    weight = col("weight")
    product = col("product")
    target = col("target")
    gradient = when(_is_trainable(settings), product - target).otherwise(0.0)
    curves = {model: [] for model in settings}
    with closing(NormalEquationTables(moments)) as system:
        vectors, iteration = system.with_product(system.features, "weight"), 0
        active_models = {
            model for model in system.mean_squares if settings[model]["iterations"] > 0
        }
        while active_models:
            iteration += 1
            step_sizes = {
                model: params["step"] * (model in active_models)
                for model, params in settings.items()
            }
            update = lookup_by_model(step_sizes) / math.sqrt(iteration) * gradient
            vectors, sums = system.step(
                vectors.withColumns({"change": update, "weight": weight - update}),
                "weight",
                change=F.pow("change", 2),
                weight=weight * weight,
                loss=weight * (product - 2 * target),
            )
            for model in list(active_models):
                params, model_sums = settings[model], sums[model]
                norms = math.sqrt(model_sums.change), math.sqrt(model_sums.weight)
                loss = max(system.mean_squares[model] + model_sums.loss, 0)
                curves[model].append([math.sqrt(loss), norms[0]])
                converged = has_converged(iteration, *norms, params["tolerance"])
                if converged or iteration == params["iterations"]:
                    active_models.remove(model)
        return _build_fit_result(
            vectors, {model: len(curve) for model, curve in curves.items()}, curves
        )


def conjugate_gradient(moments: DataFrame, settings: SettingsByModel) -> DataFrame:
    """Solve the L2-regularized normal equations with a Jacobi (diagonal) preconditioner."""
    residual = col("residual")
    direction = col("direction")
    penalty = lookup_by_model(
        {model: params["penalty"] for model, params in settings.items()}
    )
    penalty = when(is_intercept(), 0.0).otherwise(penalty)
    diagonal = col("frequency") + penalty
    preconditioned = when(
        _is_trainable(settings) & (diagonal > 0), residual / diagonal
    ).otherwise(0.0)
    product = col("product") + penalty * direction
    iterations = dict.fromkeys(settings, 0)
    zeros = dict.fromkeys(settings, 0.0)

    def collect_unconverged_residuals(vectors: DataFrame) -> dict[int, float]:
        return {
            model: model_sums.left
            for model, model_sums in collect_sums_by_model(
                vectors, left=residual * preconditioned
            ).items()
            if model_sums.left
            > settings[model]["tolerance"] ** 2 * system.mean_squares.get(model, 0)
        }

    with closing(NormalEquationTables(moments)) as system:
        vectors = system.features.withColumnRenamed("target", "residual")
        vectors = vectors.withColumns({"weight": lit(0.0), "direction": preconditioned})
        sq_norms = collect_unconverged_residuals(vectors)
        while sq_norms:
            for model in sq_norms:
                require_convergence(iterations[model], settings[model]["iterations"])
                iterations[model] += 1
            vectors, sums = system.step(vectors, "direction", bend=direction * product)
            alpha = lookup_by_model(
                zeros | {m: sq_norm / sums[m].bend for m, sq_norm in sq_norms.items()}
            )
            vectors = vectors.withColumn("weight", col("weight") + alpha * direction)
            vectors = vectors.withColumn("residual", residual - alpha * product)
            prev_sq_norms, sq_norms = sq_norms, collect_unconverged_residuals(vectors)
            beta = lookup_by_model(
                zeros
                | {m: sq_norm / prev_sq_norms[m] for m, sq_norm in sq_norms.items()}
            )
            vectors = vectors.withColumn("direction", preconditioned + beta * direction)
        return _build_fit_result(vectors, iterations, dict.fromkeys(settings, []))


def _feature_join_key(field: str, value: str) -> Column:
    """Build a non-null join key for a feature, so an equi-join can reuse the partitioning."""
    return array(field, value).alias("column")


def _is_trainable(settings: SettingsByModel) -> Column:
    has_intercept = {model: params["intercept"] for model, params in settings.items()}
    return lookup_by_model(has_intercept, "boolean") | ~is_intercept()


def _build_fit_result(
    vectors: DataFrame, iterations: Mapping[int, int], curves: Mapping
) -> DataFrame:
    curve = when(is_intercept(), lookup_by_model(curves, "array<array<double>>"))
    iteration_count = lookup_by_model(iterations, "int").alias("iterations")
    return checkpoint(
        vectors.select(
            *_MODEL_FEATURE_KEY, "weight", iteration_count, curve.alias("curve")
        )
    )
