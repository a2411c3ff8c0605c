"""Tests for streaming jobs across multiple micro-batches, injected failures and restarts."""

import os
import random
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from aislecast.errors import BadInputError
from aislecast.incremental.ledger import Transaction
from aislecast.learning.models import load_model
from aislecast.learning.solvers import DEPLOYED_DESCENT
from aislecast.plans import live
from aislecast.schemas import CONVERSION_FIELDS
from aislecast.sources.folders import StagingFolder
from aislecast.sources.log_files import stream_log_files
from aislecast.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_parquet,
    table_path,
)
from aislecast.streaming.daily_close import DailyClose
from aislecast.streaming.log_ingest import LogIngest
from aislecast.streaming.models import ForecastService, MonthlyModelUpdater
from aislecast.streaming.monitors import ErrorMonitor, HourlyZoneReads
from aislecast.streaming.sales import LiveConversion, LiveZoneSales
from aislecast.streaming.silent_items import SilentItemMonitor
from tests import brute_force as brute
from tests.building import SAMPLE_LOGS, make_arrow_table, make_df, read, write_logs
from tests.comparing import assert_matches_sql, assert_rows_equal


class MicroBatchSource:
    """A Parquet streaming source for a table, with one subdirectory per micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self._folder = folder
        self._schema = TABLE_SCHEMAS[table]
        self._numbers = count(1)
        # Each batch is written as a single file, so this limit never splits one across triggers.
        reader = spark.readStream.schema(self._schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(folder), recursiveFileLookup=True)

    def deliver(self, rows):
        batch_number = next(self._numbers)
        path = self._folder / f"delivery-{batch_number}" / "rows.parquet"
        path.parent.mkdir()
        pq.write_table(make_arrow_table(rows, self._schema), path)
        os.utime(path, (batch_number, batch_number))
        return self.stream


def run_until_publish_failure(monkeypatch, job, stream, step: str, published: bool):
    """Run a job and fail it at `step`: just after publishing if `published`, else just before."""
    original_publish = StagingFolder.publish

    def publish_with_failure(staging):
        if published or not staging.destination.endswith(step):
            original_publish(staging)
        if staging.destination.endswith(step):
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(StagingFolder, "publish", publish_with_failure)
        job.catch_up(stream)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (LiveZoneSales, "tag_snapshots", live.STREAM_ZONE_SALES_SQL),
        (LiveConversion, "tag_reads", live.STREAM_CONVERSION_RATE_SQL),
        (HourlyZoneReads, "tag_reads", live.STREAM_HOURLY_ZONE_READS_SQL),
        (SilentItemMonitor, "tag_reads", live.STREAM_SILENT_ITEMS_SQL),
        (DailyClose, "tag_reads", live.STREAM_PROVISIONAL_CONVERSION_SQL),
        (ErrorMonitor, "prediction_log", live.STREAM_ERROR_MONITOR_SQL),
        (ForecastService, "forecast_requests", live.STREAM_FORECAST_REQUESTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batching_and_restarts_do_not_change_the_result(
    spark, awkward, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    rows = random.Random(2).sample(awkward[table], len(awkward[table]))
    if job is DailyClose:
        rows.sort(key=lambda row: row["received_at"])
    job_args = (
        [load_model(spark, awkward_dir, "conversion")] if job is ForecastService else []
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", table)
    batch_size = len(rows) // 3 + 1
    for start in range(0, len(rows), batch_size):
        source.deliver(rows[start : start + batch_size])

    def create_job():
        return job(spark, f"{tmp_path}/job", *job_args)

    run_until_publish_failure(
        monkeypatch, create_job(), source.stream, "batch-1", published=False
    )
    run_until_publish_failure(
        monkeypatch, create_job(), source.stream, "batch-1", published=True
    )
    assert_matches_sql(create_job().catch_up(source.stream), awkward_dir, sql)
    assert create_job().ledger.steps == ["batch-0", "batch-1", "batch-2"]


def test_streams_multi_file_table(spark, awkward_dir, tmp_path):
    predictions_df = read_table(spark, awkward_dir, "prediction_log")
    predictions_df.repartition(3).write.parquet(
        table_path(str(tmp_path), "prediction_log")
    )
    result_df = live.stream_error_monitor(spark, str(tmp_path))
    assert_matches_sql(result_df, awkward_dir, live.STREAM_ERROR_MONITOR_SQL)


def test_batching_invariant_job_accepts_files_per_batch(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "prediction_log").repartition(2).write.parquet(
        f"{tmp_path}/in"
    )
    stream = stream_parquet(
        spark, f"{tmp_path}/in", TABLE_SCHEMAS["prediction_log"], files_per_batch=1
    )
    job = ErrorMonitor(spark, f"{tmp_path}/job")
    assert_matches_sql(job.catch_up(stream), awkward_dir, live.STREAM_ERROR_MONITOR_SQL)
    assert job.ledger.steps == ["batch-0", "batch-1"]


def test_hourly_reads_plan_sorts_by_zone_before_shuffle_and_avoids_xxhash64(
    spark, tmp_path, monkeypatch, capsys
):
    original_append = Transaction.append

    def explain_and_append(transaction, table, df):
        df.explain()
        return original_append(transaction, table, df)

    monkeypatch.setattr(Transaction, "append", explain_and_append)
    stream = MicroBatchSource(spark, tmp_path / "in", "tag_reads").deliver(
        [read(1, "A", "2016-01-01")]
    )
    query = HourlyZoneReads(spark, f"{tmp_path}/job").start(stream)
    query.awaitTermination()
    count_plan = capsys.readouterr().out
    assert count_plan.count("Exchange") == 1 and "xxhash64" not in count_plan

    query.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "partial_min" in pre_shuffle_plan and "Sort [zone" in pre_shuffle_plan


def test_hourly_reads_with_nulls_and_duplicate_ids(spark, tmp_path):
    # Synthetic bad data: nulls, and an id reused with a different timestamp, status or zone.
    first = read(1, "A", "2016-01-01 09:00")
    null_zone = read(2, "A", "2016-01-01 09:00", None, None)
    null_id = read(None, None, "2016-01-01 09:59", "Sold", "")
    null_ts = {"read_id": 3, "zone": "TV"}
    reused_id_reads = [
        read(1, "A", "2016-01-01 09:30"),
        read(1, "A", "2016-01-01 09:00", "Sold"),
        read(1, "A", "2016-01-01 09:00", zone=None),
    ]
    source = MicroBatchSource(spark, tmp_path / "in", "tag_reads")
    for rows in (
        [first, first, null_zone, null_id, null_ts],
        [],
        [*reused_id_reads, first, null_zone, null_id],
    ):
        source.deliver(rows)
    hour_start = datetime(2016, 1, 1, 9)
    counts_df = HourlyZoneReads(spark, f"{tmp_path}/job").catch_up(source.stream)
    assert_rows_equal(
        counts_df,
        [(hour_start, "TV", 3, 1), (hour_start, None, 2, 0), (hour_start, "", 1, 1)],
    )


def test_log_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    write_logs(tmp_path / "inbox", first=SAMPLE_LOGS["first"])
    stream = stream_log_files(spark, f"{tmp_path}/inbox")
    job_dir = f"{tmp_path}/job"
    run_until_publish_failure(
        monkeypatch, LogIngest(spark, job_dir), stream, "batch-0", published=True
    )
    write_logs(tmp_path / "inbox", second=[*SAMPLE_LOGS["second"], "end of file"])
    run_until_publish_failure(
        monkeypatch, LogIngest(spark, job_dir), stream, "batch-1", published=False
    )

    job = LogIngest(spark, job_dir)
    counts_df = job.catch_up(stream).select(
        regexp_extract("file_id", r"(\w+)\.csv", 1),
        F.day("day"),
        "n_lines",
        "n_sold_reads",
    )
    second_file_counts = [("second", day, 1, int(day == 6)) for day in (5, 6, 7, None)]
    assert_rows_equal(
        counts_df, [("first", 4, 3, 0), ("first", 5, 1, 1), *second_file_counts]
    )
    assert_rows_equal(
        job.quarantine().drop("file_id"), [(5, "end of file", 1, "too_few_fields")]
    )


def test_alerts_are_raised_on_timeout_then_updated_and_retracted(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "in", "tag_reads")
    job = SilentItemMonitor(spark, f"{tmp_path}/job")

    def get_alerts_after(*reads):
        return job.catch_up(source.deliver(reads)).select("read_id", "seen_again")

    assert_rows_equal(
        get_alerts_after(
            read(1, "A", "2016-01-01"), read(2, "B", "2016-01-15", "Sold")
        ),
        [],
    )
    assert_rows_equal(
        get_alerts_after(read(3, "B", "2016-01-15 00:00:00.000001", "Sold")),
        [(1, None)],
    )
    assert_rows_equal(
        get_alerts_after(read(4, "A", "2016-01-20")), [(1, datetime(2016, 1, 20))]
    )
    assert_rows_equal(get_alerts_after(read(5, "A", "2016-01-10")), [])


def test_daily_close_publishes_each_day_once_and_evicts_state(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "in", "tag_reads")
    job = DailyClose(spark, f"{tmp_path}/job", memory_days=3)
    initial_reads = [
        read(1, "A", "2016-01-01 09:00"),
        read(2, "B", "2016-01-01 10:00", "Sold"),
    ]
    assert job.catch_up(source.deliver(initial_reads)).isEmpty()
    on_time_read = read(3, "C", "2016-01-01 20:00", received_at="2016-01-02 01:59")
    assert job.catch_up(source.deliver([on_time_read])).isEmpty()

    late_read = read(4, "A", "2016-01-01 21:00", "Sold", received_at="2016-01-02 02:00")
    first_day_row = (date(2016, 1, 1), "TV", "G1", 1, 3, 1 / 3)
    assert_rows_equal(job.catch_up(source.deliver([late_read])), [first_day_row])

    delayed_read = read(5, "D", "2016-01-01 12:00", "Sold")
    newer_reads = [
        read(6, "A", "2016-01-05 12:00", "Sold", "Till"),
        read(7, "E", "2016-01-10 12:00"),
    ]
    post_eviction_row = (date(2016, 1, 5), "Till", "G1", 1, 1, 1.0)
    assert_rows_equal(
        job.catch_up(source.deliver([delayed_read, *newer_reads])),
        [first_day_row, post_eviction_row],
    )
    assert_rows_equal(job.late_reads().select("read_id"), [(4,), (5,)])
    assert_rows_equal(job.visits().select("serial"), [("E",)])


def test_watermark_ignores_outlier_arrival_times_but_advances_after_outage(
    spark, tmp_path
):
    source = MicroBatchSource(spark, tmp_path / "in", "tag_reads")
    job = DailyClose(spark, f"{tmp_path}/job")
    outliers = [
        read(n, "X", "2016-01-01 09:00", received_at="2030-01-01") for n in (1, 2)
    ]
    source.deliver([read(3, "A", "2016-01-01 09:00", "Sold"), outliers[0]])
    source.deliver([outliers[1]])
    source.deliver([read(4, "B", "2016-01-03 09:00", "Sold")])
    assert_rows_equal(job.catch_up(source.stream).select("day"), [(date(2016, 1, 1),)])

    post_outage_reads = [read(n, str(n), "2016-06-01 09:00") for n in range(10, 200)]
    assert job.catch_up(source.deliver(post_outage_reads)).count() == 2
    assert_rows_equal(job.misdated_reads().select("read_id"), [(1,), (2,)])
    assert job.late_reads().isEmpty()


def test_model_updater_requires_multi_file_month_in_one_batch(spark, awkward, tmp_path):
    december_rows = [
        row
        for row in brute.filter_finite_rows(awkward["conversion_history"])
        if row["month"] == 12
    ]
    schema = TABLE_SCHEMAS["conversion_history"]
    input_dir = f"{tmp_path}/in"
    make_df(spark, december_rows, schema).repartition(2).write.parquet(
        f"{input_dir}/december"
    )
    job = MonthlyModelUpdater(spark, f"{tmp_path}/job")
    with pytest.raises(BadInputError, match="whole deliveries"):
        job.catch_up(stream_parquet(spark, input_dir, schema, files_per_batch=1))
    expected = brute.fit_gradient_descent(
        december_rows, CONVERSION_FIELDS, DEPLOYED_DESCENT
    ).table()
    assert_rows_equal(job.catch_up(stream_parquet(spark, input_dir, schema)), expected)


def test_model_updater_trains_on_each_month_exactly_once(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    examples = brute.filter_finite_rows(awkward["conversion_history"])
    monthly_rows = [
        [row for row in examples if brute.month_of(row) == month]
        for month in sorted(set(map(brute.month_of, examples)))
    ]
    weights, iterations = {}, 0
    for rows in monthly_rows:
        fit = brute.fit_gradient_descent(
            rows, CONVERSION_FIELDS, DEPLOYED_DESCENT, start=weights
        )
        weights, iterations = fit.weights, iterations + len(fit.curve)
    expected = [(*feature, weight, iterations) for feature, weight in weights.items()]
    assert_rows_equal(live.stream_model_updates(spark, awkward_dir), expected)

    source = MicroBatchSource(spark, tmp_path / "in", "conversion_history")
    job_dir = f"{tmp_path}/job"
    source.deliver(monthly_rows[0])
    source.deliver([row for rows in monthly_rows[1:] for row in rows])
    source.deliver(monthly_rows[0][:1])
    for step, published in (("2014-12.batch-1", True), ("2015-02.batch-1", False)):
        job = MonthlyModelUpdater(spark, job_dir)
        run_until_publish_failure(monkeypatch, job, source.stream, step, published)
    job = MonthlyModelUpdater(spark, job_dir)
    assert_rows_equal(job.catch_up(source.stream), expected)
    assert job.learned_months == ["2014-11", "2014-12", "2015-01", "2015-02"]
    first_month_fit = brute.fit_gradient_descent(
        monthly_rows[0], CONVERSION_FIELDS, DEPLOYED_DESCENT
    )
    assert_rows_equal(
        job.model(after="2014-11").weight_table(), first_month_fit.table()
    )
    assert_rows_equal(
        job.late_rows().select("feature_id"), [(monthly_rows[0][0]["feature_id"],)]
    )
