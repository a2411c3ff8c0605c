"""Brute-force reference models, computed on a dense matrix with one row per example."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np

from aislecast.learning.solvers import Descent

INTERCEPT = ("intercept", None)


def filter_finite_rows(rows: list[dict]) -> list[dict]:
    """Return the rows with a non-null, finite label."""
    return [
        row for row in rows if row["label"] is not None and math.isfinite(row["label"])
    ]


def clean_zone_rows(rows: list[dict]) -> tuple[list[dict], float, float]:
    """Return the cleaned zone rows with z-score ``z``, and the label mean and standard deviation."""
    rows = filter_finite_rows(rows)
    labels = [row["label"] for row in rows]
    mean = float(np.mean(labels))
    std = float(np.std(labels))
    support = Counter(row["zone"] for row in rows)
    eligible = [
        row
        for row in rows
        if support[row["zone"]] > 20 and row["zone"] != "Exit Gate 2"
    ]
    standardized = [{**row, "z": (row["label"] - mean) / std} for row in eligible]
    return [row for row in standardized if row["z"] < 0.25], mean, std


def month_of(row: dict) -> tuple[int, int]:
    """Return a row's year and month."""
    return row["year"], row["month"]


def features(row: dict, fields) -> list[tuple]:
    """Return a row's active one-hot features as (field, value) pairs."""
    return [
        (field, None if row[field] is None else str(row[field])) for field in fields
    ]


def vocabulary(rows: list[dict], fields, known_features=()) -> list[tuple]:
    """Return the ordered union of the known features, all months and the features in ``rows``."""
    month_features = [("month", str(month)) for month in range(1, 13)]
    observed_features = [feature for row in rows for feature in features(row, fields)]
    return list(dict.fromkeys([*known_features, *month_features, *observed_features]))


def build_design_matrix(rows: list[dict], fields, columns: list[tuple]) -> np.ndarray:
    """One-hot encode the rows as a dense design matrix."""
    active_sets = [{INTERCEPT, *features(row, fields)} for row in rows]
    return np.array(
        [[col in active for col in columns] for active in active_sets], dtype=float
    )


def column(rows: list[dict], name: str) -> np.ndarray:
    """Return the named column as an array."""
    return np.array([row[name] for row in rows])


def rmse(errors: np.ndarray) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


@dataclass
class FitResult:
    """Fitted weights by feature, with the RMSE and update norm of each iteration."""

    fields: tuple
    weights: dict
    curve: list

    def predict(self, rows: list[dict]) -> np.ndarray:
        """Return predictions for the rows. Unseen feature values have weight 0."""
        return build_design_matrix(rows, self.fields, list(self.weights)) @ list(
            self.weights.values()
        )

    def table(self) -> list[tuple]:
        """Return one (field, value, weight, iterations) row per feature."""
        return [
            (*feature, weight, len(self.curve))
            for feature, weight in self.weights.items()
        ]


def fit_gradient_descent(
    rows: list[dict], fields, config: Descent, label_col="label", start=None
) -> FitResult:
    """Fit a linear model with full-batch gradient descent."""
    start = {**({INTERCEPT: 1.0} if config.intercept else {}), **(start or {})}
    columns = vocabulary(rows, fields, start)
    x = build_design_matrix(rows, fields, columns)
    y = column(rows, label_col)
    weights = np.array([start.get(feature, 0.0) for feature in columns])
    history = []
    for t in range(1, config.iterations + 1):
        update = config.step / math.sqrt(t) * (x.T @ (x @ weights - y)) / len(y)
        weights = weights - update
        history.append((rmse(x @ weights - y), float(np.linalg.norm(update))))
        if t >= 2 and np.linalg.norm(update) < config.tolerance * max(
            np.linalg.norm(weights), 1
        ):
            break
    return FitResult(fields, dict(zip(columns, weights.tolist())), history)


def fit_least_squares(
    rows: list[dict], fields, label_col="label", penalty=0.0
) -> FitResult:
    """Solve least squares exactly. With an L2 penalty, also fit an unpenalized intercept."""
    columns = vocabulary(rows, fields, [INTERCEPT] if penalty else [])
    ridge = np.diag(
        [math.sqrt(penalty * len(rows)) * (col != INTERCEPT) for col in columns]
    )
    x = np.vstack([build_design_matrix(rows, fields, columns), ridge])
    y = np.concatenate([column(rows, label_col), np.zeros(len(columns))])
    return FitResult(fields, dict(zip(columns, np.linalg.lstsq(x, y)[0].tolist())), [])
