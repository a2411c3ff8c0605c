"""Tests for jobs that ingest text logs. All log lines, including malformed ones, are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from aislecast.errors import BadInputError
from aislecast.jobs import chains
from aislecast.jobs.extraction import extract_conversion_features
from aislecast.learning.solvers import DEPLOYED_DESCENT
from aislecast.operators.read_logs import LogLayout
from aislecast.plans.logs import parse_read_log
from aislecast.schemas import CONVERSION_FIELDS
from aislecast.session import preferred_settings
from aislecast.sources.log_files import TextLogs, scan_log_files
from tests import brute_force as brute
from tests.building import (
    HEADER,
    SAMPLE_LOGS,
    make_calendar_features,
    make_log_line,
    write_logs,
)
from tests.comparing import assert_rows_equal

FEATURES = [(2016, 1, 1, 5, 1, "Audio", "G2", 0.5), (2016, 1, 1, 6, 2, "TV", "G1", 0.5)]


def test_conversion_rates_match_hand_computed_values(spark, tmp_path):
    log_path = write_logs(tmp_path / "logs", **SAMPLE_LOGS)
    features_df = extract_conversion_features(
        spark, log_path, f"{tmp_path}/out", strict=True, single_file=True
    )
    assert_rows_equal(features_df, FEATURES)
    assert len(list(tmp_path.glob("out/features/*.parquet"))) == 1


def test_sold_status_breaks_timestamp_ties_regardless_of_order(spark, tmp_path):
    tied_lines = [
        make_log_line(serial, "1/4/16 9:00", status)
        for serial in "AB"
        for status in ("Sold", "Z")
    ]
    log_path = write_logs(
        tmp_path / "logs", only=[HEADER, *tied_lines[:2], *reversed(tied_lines[2:])]
    )
    features_df = extract_conversion_features(spark, log_path, f"{tmp_path}/out")
    assert_rows_equal(features_df, [(2016, 1, 1, 4, 0, "TV", "G1", 1.0)])


def test_malformed_lines_are_quarantined_and_raise_in_strict_mode(spark, tmp_path):
    truncated_line = "A,01/04/16 09:00"
    bad_date_line = make_log_line("A", "02/30/16 09:00")
    log_path = write_logs(
        tmp_path / "logs",
        **SAMPLE_LOGS,
        third=["Tag,Seen", truncated_line, HEADER, bad_date_line],
    )
    assert_rows_equal(
        extract_conversion_features(spark, log_path, f"{tmp_path}/lenient"), FEATURES
    )

    with pytest.raises(BadInputError, match="third"):
        extract_conversion_features(spark, log_path, f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict" / "features").exists()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/strict/quarantine").drop("file_id"),
        [
            (2, truncated_line, 2, "too_few_fields"),
            (3, HEADER, 14, "bad_time"),
            (4, bad_date_line, 14, "bad_time"),
        ],
    )


def test_strict_parsing_raises_on_malformed_archived_lines(spark, awkward_dir):
    with pytest.raises(BadInputError):
        parse_read_log(spark, awkward_dir, strict=True)


def test_custom_field_layout(spark, tmp_path):
    layout = LogLayout(
        time=0, serial=1, zone=2, item_group=3, status=4, brand=3, department=3
    )
    log_path = write_logs(
        tmp_path / "logs", only=["header", "1/4/16 9:00,A,TV,G1,Sold"]
    )
    features_df = extract_conversion_features(
        spark, log_path, f"{tmp_path}/out", layout=layout
    )
    assert_rows_equal(features_df, [(2016, 1, 1, 4, 0, "TV", "G1", 1.0)])


@pytest.mark.parametrize("limits", [[], ["nothing_broadcast"]])
def test_headers_and_line_numbers_are_tracked_across_input_splits(
    spark, tmp_path, request, limits
):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    first_line = make_log_line("opening", "1/1/16 0:00")

    def make_line(line_no: int) -> str:
        if line_no % 10 == 1:
            return first_line
        return (
            f"bad {line_no}"
            if line_no % 7 == 0
            else make_log_line(line_no, "1/2/16 0:00")
        )

    lines = [make_line(line_no) for line_no in range(1, 301)]
    log_path = write_logs(
        tmp_path / "logs", headerless=lines, headed=[HEADER, *lines[1:]]
    )
    with preferred_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = scan_log_files(spark, log_path)
        assert lines_df.select("block_start").distinct().count() > 5
        logs = TextLogs(lines_df)
        malformed = [
            (line_no, text)
            for line_no, text in enumerate(lines, 1)
            if text.startswith("bad")
        ]
        assert_rows_equal(logs.rejects().select("line_no", "line"), malformed * 2)
        duplicates = (
            logs.reads().filter("serial = 'opening'").select("file_id").collect()
        )
    assert [Path(file_id).stem for (file_id,) in duplicates] == ["headed"] * 29


def test_logs_are_read_once_so_line_numbers_are_stable_when_parallelism_changes(
    spark, tmp_path
):
    lines = [
        HEADER,
        *[make_log_line(serial, "1/2/16 0:00") for serial in range(5)],
        "bad",
    ]
    file_names = [f"log{n}" for n in range(8)]
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    log_path = write_logs(tmp_path / "logs", **dict.fromkeys(file_names, lines))
    with preferred_settings(spark, {parallelism_key: "2"}):
        logs = TextLogs(scan_log_files(spark, log_path))
    write_logs(tmp_path / "logs", **dict.fromkeys(file_names, []))
    with preferred_settings(spark, {parallelism_key: "8"}):
        assert_rows_equal(logs.rejects().select("line_no", "line"), [(7, "bad")] * 8)
        assert logs.reads().count() == 40


def test_reads_and_rejects_use_partition_pruning(spark, tmp_path, capsys):
    logs = TextLogs(scan_log_files(spark, write_logs(tmp_path / "logs", **SAMPLE_LOGS)))
    for df in (logs.reads(), logs.rejects()):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert plan.count("PartitionFilters") == plan.count("ReadSchema") == 1


@pytest.mark.parametrize(
    "lines, serials, bad",
    [
        ([], [], []),
        ([HEADER, HEADER], [], []),
        ([HEADER, "", "cut", HEADER, "cut"], [], [(2, ""), (3, "cut"), (5, "cut")]),
        (
            [make_log_line(serial, "1/4/16 9:00") for serial in ("A", "", "A", "")],
            ["", ""],
            [],
        ),
    ],
    ids=["empty", "only headers", "no reads", "only reads"],
)
def test_log_with_no_reads_or_no_rejects(spark, tmp_path, lines, serials, bad):
    log_path = tmp_path / "only.csv"
    log_path.write_text("\n".join(lines))
    logs = TextLogs(scan_log_files(spark, str(log_path)))
    assert_rows_equal(logs.reads().select("serial"), [(serial,) for serial in serials])
    assert_rows_equal(logs.rejects().select("line_no", "line"), bad)


def test_pipeline_resumes_after_mid_stage_failure(spark, tmp_path, monkeypatch):
    log_path = write_logs(tmp_path / "logs", **SAMPLE_LOGS)
    work_dir = f"{tmp_path}/work"
    date_range = {"first_day": date(2016, 4, 4), "last_day": date(2016, 4, 6)}

    def fail_after_partial_write(spark, features, model_folder):
        Path(model_folder, "saved_models.parquet").mkdir(parents=True)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(chains, "train_conversion_model", fail_after_partial_write)
        chains.logs_to_forecast(spark, log_path, work_dir, **date_range)
    # The completed extraction stage is reused, so emptying the logs does not affect the result.
    write_logs(tmp_path / "logs", first=[], second=[])
    forecast_df = chains.logs_to_forecast(spark, log_path, work_dir, **date_range)
    with pytest.raises(FileExistsError, match="answers"):
        chains.logs_to_forecast(
            spark, log_path, work_dir, **{**date_range, "last_day": date(2016, 5, 1)}
        )

    examples = [dict(zip([*CONVERSION_FIELDS, "label"], row)) for row in FEATURES]
    grid = [
        {
            **make_calendar_features(date_range["first_day"] + timedelta(days=offset)),
            "zone": zone,
            "item_group": group,
        }
        for offset in range(3)
        for zone in ("Audio", "TV")
        for group in ("G1", "G2")
    ]
    predictions = (
        brute.fit_gradient_descent(examples, CONVERSION_FIELDS, DEPLOYED_DESCENT)
        .predict(grid)
        .tolist()
    )
    # The unseen month (April) gets weight 0, but the model cannot score the 4th or a Monday.
    expected = [
        (*row.values(), prediction if row["day_of_week"] else None)
        for row, prediction in zip(grid, predictions)
    ]
    assert_rows_equal(forecast_df, expected)
