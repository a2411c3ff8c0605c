"""End-to-end job tests with both size limits set to 0 to force distributed model training."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from aislecast.jobs.zone_training import validate_zone_model
from aislecast.learning import large_models
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import Descent, LeastSquares
from aislecast.learning.validation import backtest, compare_descents
from aislecast.plans.inputs import CHAIN_CLEANING_RULES, read_conversion_examples
from aislecast.schemas import CONVERSION_FIELDS, ZONE_FIELDS
from aislecast.session import TASK_ROWS_KEY, preferred_settings
from aislecast.sources.tables import table_path
from tests import brute_force as brute
from tests.comparing import assert_rows_equal


@pytest.fixture
def steps(monkeypatch, small_tasks, nothing_broadcast) -> list[str]:
    """Capture the physical plan of each distributed solver step."""
    plans = []
    original_step = large_models.NormalEquationTables.step

    def step_spy(system, vectors, column, **sums):
        execution = system.with_product(vectors, column)._jdf.queryExecution()
        plans.append(execution.executedPlan().toString())
        return original_step(system, vectors, column, **sums)

    monkeypatch.setattr(large_models.NormalEquationTables, "step", step_spy)
    return plans


def test_holdout_splits_share_solver_steps(
    spark, awkward, awkward_dir, tmp_path, steps
):
    solver = Descent(5, 0.75, intercept=True)
    history_path = table_path(awkward_dir, "zone_history")
    result = validate_zone_model(
        spark,
        history_path,
        str(tmp_path),
        seed=1,
        rules=CHAIN_CLEANING_RULES,
        descent=solver,
    )
    predictions = {
        (row.round_no, row.feature_id): row for row in result.predictions.collect()
    }

    clean_rows = brute.clean_zone_rows(awkward["zone_history"])[0]
    initial_weights = dict.fromkeys(brute.vocabulary(clean_rows, ZONE_FIELDS), 0.0)
    for round_no in range(1, 6):
        train = [
            row
            for row in clean_rows
            if predictions[round_no, row["feature_id"]].side == "train"
        ]
        expected = brute.fit_gradient_descent(
            train, ZONE_FIELDS, solver, "z", initial_weights
        ).predict(clean_rows)
        actual = [
            predictions[round_no, row["feature_id"]].predicted for row in clean_rows
        ]
        assert actual == pytest.approx(expected)

    assert len(steps) == 5
    for plan in steps:
        join_to_matrix_scan = plan.partition("ShuffledHashJoin")[2].partition(
            "InMemoryTableScan"
        )[0]
        assert join_to_matrix_scan and "Exchange" not in join_to_matrix_scan


def test_backtest_applies_early_stopping_per_model(spark, awkward, awkward_dir, steps):
    solver = Descent(9, 0.25, tolerance=0.04)
    rows = brute.filter_finite_rows(awkward["conversion_history"])
    expected = []
    for month in sorted(set(map(brute.month_of, rows)))[1:]:
        test = [row for row in rows if brute.month_of(row) == month]
        train = [row for row in rows if brute.month_of(row) < month]
        model = brute.fit_gradient_descent(train, CONVERSION_FIELDS, solver)
        rmse = brute.rmse(model.predict(test) - brute.column(test, "label"))
        expected.append((*month, len(model.curve), rmse))
    result_df = backtest(
        read_conversion_examples(spark, awkward_dir), CONVERSION_FIELDS, solver
    )
    assert_rows_equal(result_df.select("year", "month", "iterations", "rmse"), expected)
    iteration_counts = {iterations for _, _, iterations, _ in expected}
    assert len(iteration_counts) > 1 and len(steps) == max(iteration_counts)


def test_hyperparameter_configs_share_solver_steps(spark, awkward, awkward_dir, steps):
    solvers = {"short": Descent(1, 0.25), "shifted": Descent(2, 0.01, intercept=True)}
    rows = brute.filter_finite_rows(awkward["conversion_history"])
    expected = [
        (name, t, *point)
        for name, solver in solvers.items()
        for t, point in enumerate(
            brute.fit_gradient_descent(rows, CONVERSION_FIELDS, solver).curve, 1
        )
    ]
    examples = read_conversion_examples(spark, awkward_dir)
    assert_rows_equal(compare_descents(examples, CONVERSION_FIELDS, solvers), expected)
    assert len(steps) == 2


@pytest.mark.parametrize("task_rows", ["0", "1000000"])
def test_least_squares_raises_when_not_converged(spark, awkward_dir, task_rows):
    moments = Moments.of(
        read_conversion_examples(spark, awkward_dir), CONVERSION_FIELDS, lit(0)
    )
    expect_error = pytest.raises(
        (ArithmeticError, PythonException), match="did not converge in 1 "
    )
    with preferred_settings(spark, {TASK_ROWS_KEY: task_rows}), expect_error:
        LeastSquares(iterations=1).fit(moments).collect()
