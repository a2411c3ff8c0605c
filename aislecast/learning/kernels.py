"""The arithmetic that one task does for one model.

This module is sent to the executors by value, so it imports nothing else from the library.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

INTERCEPT = "intercept"


class NormalEquations(NamedTuple):
    """A least-squares problem: ``times`` multiplies by X'X / n, and ``target`` is X'y / n."""

    features: pa.Table
    start: np.ndarray
    n_rows: float
    target: np.ndarray
    mean_square: float
    times: Callable[[np.ndarray], np.ndarray]


def from_moments(moments: pa.Table) -> NormalEquations:
    """The problem that a model's moments and starting weights describe."""
    own = moments.select(["model", "field", "value"])
    other = moments.select(["model", "other_field", "other_value"]).rename_columns(
        own.column_names
    )
    features, codes = _index_features(
        pa.concat_tables([own, other], promote_options="default")
    )
    left, right = codes.reshape(2, -1)
    n, label_sum, square_sum, weight = (
        moments[name].fill_null(0).to_numpy()
        for name in ("n", "label_sum", "square_sum", "weight")
    )
    same = left == right
    overall = same & _is_intercept(features)[left]
    n_rows = n[overall].sum()
    scale = 1 / max(n_rows, 1)
    rows = np.append(left, right[~same])
    columns = np.append(right, left[~same])
    shares = np.append(n, n[~same]) * scale
    return NormalEquations(
        features,
        start=np.bincount(left[same], weight[same], len(features)),
        n_rows=n_rows,
        target=np.bincount(left[same], label_sum[same], len(features)) * scale,
        mean_square=square_sum[overall].sum() * scale,
        times=lambda vector: np.bincount(rows, shares * vector[columns], len(features)),
    )


def from_rows(
    examples: pa.Table, fields: Sequence[str], intercept: float
) -> NormalEquations:
    """The problem of a few labelled rows, starting from zero weights and the given intercept."""
    n_rows = len(examples)
    values = [(name, examples[name].cast(pa.string())) for name in fields]
    values.append((INTERCEPT, pa.nulls(n_rows, pa.string())))
    if "month" in fields:
        values.append(("month", pa.array([str(month) for month in range(1, 13)])))
    named = [
        pa.table({"field": pa.repeat(name, len(own)), "value": own})
        for name, own in values
    ]
    features, codes = _index_features(pa.concat_tables(named))
    ones = codes[: (len(fields) + 1) * n_rows].reshape(-1, n_rows)
    labels = examples["label"].to_numpy()

    def per_feature(per_row: np.ndarray) -> np.ndarray:
        return (
            np.bincount(ones.ravel(), np.tile(per_row, len(ones)), len(features))
            / n_rows
        )

    return NormalEquations(
        features.append_column("model", pa.repeat(examples["model"][0], len(features))),
        start=intercept * _is_intercept(features),
        n_rows=n_rows,
        target=per_feature(labels),
        mean_square=labels @ labels / n_rows,
        times=lambda vector: per_feature(vector[ones].sum(axis=0)),
    )


def has_converged(
    iteration: int, change_norm: float, weight_norm: float, tolerance: float
) -> bool:
    """The stopping rule of gradient descent. The first iteration never stops it."""
    return iteration > 1 and change_norm < tolerance * max(weight_norm, 1)


def require_convergence(done: int, iterations: int) -> None:
    """Stop a fit that has used up its iterations, before its weights pass for a solution."""
    if done >= iterations:
        raise ArithmeticError(
            f"least squares did not converge in {iterations} iterations"
        )


def gradient_descent(
    system: NormalEquations,
    iterations: int,
    step: float,
    intercept: bool,
    tolerance: float,
) -> pa.Table:
    """Full-batch descent on the squared error, with step ``step / sqrt(t)``."""
    moving = intercept | ~_is_intercept(system.features)
    weights, curve = system.start, []
    product = system.times(weights)
    for iteration in range(1, iterations + 1 if system.n_rows else 1):
        change = step / math.sqrt(iteration) * (product - system.target) * moving
        weights = weights - change
        product = system.times(weights)
        loss = system.mean_square + weights @ (product - 2 * system.target)
        change_norm = math.sqrt(change @ change)
        curve.append([math.sqrt(max(loss, 0)), change_norm])
        if has_converged(
            iteration, change_norm, math.sqrt(weights @ weights), tolerance
        ):
            break
    return _build_fit_result(system.features, weights, len(curve), curve)


def conjugate_gradient(
    system: NormalEquations,
    penalty: float,
    intercept: bool,
    iterations: int,
    tolerance: float,
) -> pa.Table:
    """Solve the penalized normal equations, preconditioned with their diagonal."""
    is_intercept = _is_intercept(system.features)
    penalties = penalty * ~is_intercept
    # A 0/1 feature occurs with itself exactly as often as with the intercept.
    diagonal = system.times(is_intercept.astype(float)) + penalties
    moving = (intercept | ~is_intercept) & (diagonal > 0)
    gain = np.divide(1, diagonal, out=np.zeros_like(diagonal), where=moving)
    weights = np.zeros_like(gain)
    residual = system.target
    direction = gain * residual
    remaining = residual @ direction
    done = 0
    while remaining > tolerance**2 * system.mean_square:
        require_convergence(done, iterations)
        product = system.times(direction) + penalties * direction
        length = remaining / (direction @ product)
        weights = weights + length * direction
        residual = residual - length * product
        previous = remaining
        remaining = residual @ (gain * residual)
        direction = gain * residual + remaining / previous * direction
        done += 1
    return _build_fit_result(system.features, weights, done, [])


def _index_features(mentions: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The distinct features in a fixed order, and each mention's place among them."""
    field, value = (
        pc.index_in(mentions[name], pc.unique(mentions[name]).sort())
        .to_numpy()
        .astype(np.int64)
        for name in ("field", "value")
    )
    feature = field * len(mentions) + value
    _, firsts, codes = np.unique(feature, return_index=True, return_inverse=True)
    return mentions.take(firsts), codes


def _is_intercept(features: pa.Table) -> np.ndarray:
    return pc.equal(features["field"], INTERCEPT).to_numpy()


def _build_fit_result(
    features: pa.Table, weights: np.ndarray, iterations: int, curve: list
) -> pa.Table:
    """One row per feature. The intercept's row also carries the loss curve."""
    curves = [
        curve if is_intercept else None for is_intercept in _is_intercept(features)
    ]
    return (
        features.select(["model", "field", "value"])
        .append_column("weight", pa.array(weights))
        .append_column(
            "iterations", pa.array(np.full(len(weights), iterations, np.int32))
        )
        .append_column("curve", pa.array(curves, pa.list_(pa.list_(pa.float64()))))
    )
