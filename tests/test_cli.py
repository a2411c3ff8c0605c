"""Tests for the CLI, from log extraction through forecasting."""

from unittest.mock import create_autospec

import pytest

from aislecast import cli
from aislecast.plans.accuracy import error_by_zone
from aislecast.sources.tables import table_path
from aislecast.streaming.log_ingest import LogIngest
from tests.building import SAMPLE_LOGS, write_logs
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


def test_extract_train_and_forecast(spark, run, tmp_path, capsys):
    write_logs(tmp_path / "logs", **SAMPLE_LOGS)
    assert run(f"extract-conversion --logs {tmp_path}/logs --output {tmp_path}/x") == 0
    feature_args = f"--features {tmp_path}/x/features"
    assert run(f"train {feature_args} --model-folder {tmp_path}/m --iterations 1") == 0

    forecast_cmd = f"forecast --model-folder {tmp_path}/m --strict --request"
    assert run(f"{forecast_cmd} 06/01/16 06/01/16 all G1 --output {tmp_path}/f") == 0
    forecast_df = spark.read.parquet(f"{tmp_path}/f/forecast").select(
        "row_no", "zone", "prediction"
    )
    assert_rows_equal(forecast_df, [(1, "Audio", 0.625), (2, "TV", 0.625)])

    assert run(f"{forecast_cmd} 2016,1,1,6,2,Nowhere,G1 --output {tmp_path}/g") == 1
    assert "Nowhere" in capsys.readouterr().err


def test_snapshot_and_cleaning_options_are_passed_to_job(
    spark, run, awkward_dir, tmp_path
):
    source_args = f"--snapshots {table_path(awkward_dir, 'tag_snapshots')}"
    date_args = "--start 2016-02-01 --end 2016-03-01"
    cleaning_args = "--min-rows 5 --denied-zones TV Audio --max-z 3"
    assert (
        run(
            f"snapshots-to-report {source_args} {date_args} {cleaning_args} --work-folder {tmp_path}"
        )
        == 0
    )
    report = spark.read.parquet(f"{tmp_path}/report/predictions")
    assert_rows_equal(report.select("month").distinct(), [(2,)])
    assert report.filter("zone IN ('TV', 'Audio')").isEmpty()


def test_runs_plan_by_name(spark, run, awkward_dir, tmp_path):
    assert (
        run(f"run error_by_zone --data-dir {awkward_dir} --output {tmp_path}/out") == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), error_by_zone(spark, awkward_dir)
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_options_match_job_signature(run, monkeypatch, command):
    job, options = cli.COMMANDS[command]
    mock_job = create_autospec(job)
    monkeypatch.setitem(cli.COMMANDS, command, (mock_job, options))
    argv = [command]
    for option in options.split():
        spec = cli.OPTIONS[option]
        if "choices" in spec:
            argv.append(next(iter(spec["choices"])))
        elif "action" in spec:
            argv.append(option)
        else:
            argv += [option, "1" if spec.get("type") in (int, float) else "2016-01-01"]
    assert run(" ".join(argv)) == 0
    mock_job.assert_called_once()


def test_stream_processes_backlog(spark, run, tmp_path):
    write_logs(tmp_path / "in", **SAMPLE_LOGS)
    path_args = f"--inbox {tmp_path}/in --work-folder {tmp_path}/w"
    assert run(f"stream logs {path_args} --files-per-batch 1") == 0
    job = LogIngest(spark, f"{tmp_path}/w")
    assert (job.reads().count(), job.ledger.steps) == (7, ["batch-0", "batch-1"])


@pytest.mark.parametrize("name", ["learning", "daily-close"])
def test_jobs_requiring_complete_deliveries_reject_files_per_batch(
    run, tmp_path, capsys, name
):
    path_args = f"--inbox {tmp_path} --work-folder {tmp_path}/w"
    assert run(f"stream {name} {path_args} --files-per-batch 1") == 1
    assert (
        "--files-per-batch" in capsys.readouterr().err and not (tmp_path / "w").exists()
    )
