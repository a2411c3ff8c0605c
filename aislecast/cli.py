"""Command-line interface. Each command passes its options to one job as keyword arguments."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from aislecast import schemas
from aislecast.errors import BadInputError
from aislecast.incremental.conversion_table import ConversionTable
from aislecast.incremental.item_table import ItemLifecycles
from aislecast.incremental.ledger import VersionedTableStore
from aislecast.jobs import (
    chains,
    conversion_training,
    extraction,
    forecasting,
    zone_training,
)
from aislecast.jobs.promotion import promote_conversion_model
from aislecast.jobs.table_training import train_table_model
from aislecast.learning.models import CONVERSION_MODEL, load_model
from aislecast.operators.cleaning import CleaningRules
from aislecast.plans.catalog import PLANS
from aislecast.session import build_session
from aislecast.sources.log_files import stream_log_files
from aislecast.sources.snapshots import SnapshotSource, read_dump_files
from aislecast.sources.tables import read_input, stream_parquet
from aislecast.streaming.daily_close import DailyClose
from aislecast.streaming.log_ingest import LogIngest
from aislecast.streaming.models import ForecastService, MonthlyModelUpdater
from aislecast.streaming.monitors import ErrorMonitor, HourlyZoneReads
from aislecast.streaming.sales import LiveConversion, LiveZoneSales
from aislecast.streaming.silent_items import SilentItemMonitor

# Job name -> (job class, Parquet input schema). The schema is None for text logs.
_STREAMING_JOBS = {
    "conversion": (LiveConversion, schemas.TAG_READS),
    "daily-close": (DailyClose, schemas.TAG_READS),
    "errors": (ErrorMonitor, schemas.PREDICTION_LOG),
    "hourly-reads": (HourlyZoneReads, schemas.TAG_READS),
    "learning": (MonthlyModelUpdater, schemas.CONVERSION_FEATURES),
    "logs": (LogIngest, None),
    "silent-items": (SilentItemMonitor, schemas.TAG_READS),
    "zone-sales": (LiveZoneSales, schemas.SNAPSHOTS),
}

OPTIONS = {
    "--logs": dict(
        nargs="+", required=True, help="text log files, folders or patterns"
    ),
    "--snapshots": dict(nargs="+", required=True, help="snapshot files or folders"),
    "--format": dict(
        help="a file format (default: parquet), or 'dump' for what load-dump wrote"
    ),
    "--features": dict(nargs="+", required=True, help="saved feature folders"),
    "--docs": dict(
        nargs="+", required=True, help="text files with one JSON document per line"
    ),
    "--reads": dict(nargs="+", required=True, help="Parquet files of the typed feed"),
    "--delivery": dict(
        required=True, help="a name for these reads; a name counts only once"
    ),
    "--data-dir": dict(required=True, help="a folder of named tables"),
    "--inbox": dict(required=True, help="the folder in which files arrive"),
    "--output": dict(required=True, help="a new folder for the results"),
    "--text-output": dict(help="a new folder for the results as text"),
    "--work-folder": dict(
        required=True, help="keeps the progress; give it again to resume"
    ),
    "--model-folder": dict(required=True, help="the folder of the model"),
    "--model-name": dict(help="which model of the folder, such as a store id"),
    "--old-folder": dict(required=True, help="the folder of the model to go on from"),
    "--new-folder": dict(required=True, help="a new folder for the updated model"),
    "--start": dict(
        type=datetime.fromisoformat, help="the first UTC date or time to use"
    ),
    "--end": dict(
        type=datetime.fromisoformat, help="the first UTC date or time to leave out"
    ),
    "--first-day": dict(
        type=date.fromisoformat, required=True, help="the first day to forecast"
    ),
    "--last-day": dict(
        type=date.fromisoformat, required=True, help="the last day to forecast"
    ),
    "--group-id": dict(
        type=int, help="the kind of tracked thing (default: merchandise)"
    ),
    "--sold-only": dict(
        action="store_true", help="count items ever sold, not finally sold"
    ),
    "--strict": dict(
        action="store_true", help="fail on bad input instead of setting it aside"
    ),
    "--single-file": dict(action="store_true", help="write the features as one file"),
    "--iterations": dict(type=int, help="the most iterations of gradient descent"),
    "--step": dict(type=float, help="the first step size of gradient descent"),
    "--label": dict(help="the numeric column to predict (default: the last)"),
    "--fields": dict(nargs="+", help="the feature columns (default: all others)"),
    "--min-share": dict(
        type=float, help="zones and groups with a smaller share are pooled"
    ),
    "--zone": dict(help="give the series of this zone only"),
    "--days-ahead": dict(type=int, help="the number of days to forecast"),
    "--silence-days": dict(
        type=int, help="an item unseen for so long is no longer stock"
    ),
    "--seed": dict(type=int, required=True, help="the seed of the random splits"),
    "--repeats": dict(type=int, help="the number of splits"),
    "--min-rows": dict(type=int, help="a zone needs more rows than this"),
    "--denied-zones": dict(nargs="+", help="zones to leave out"),
    "--max-z": dict(type=float, help="rows need a z-score below this"),
    "--request": dict(
        nargs="+", required=True, help="START END ZONE GROUP, or one feature row"
    ),
    "--unseen-weight": dict(
        type=float, help="the weight of values that the model lacks"
    ),
    "--requests": dict(required=True, help="a table of request_id and args"),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "--files-per-batch": dict(
        type=int, help="the most files to take in one micro-batch"
    ),
    "name": dict(choices=_STREAMING_JOBS),
    "plan": dict(choices=PLANS, metavar="plan", help=f"one of {', '.join(PLANS)}"),
}
_SNAPSHOT_OPTIONS = "--snapshots --format --start --end --group-id"
_CLEANING_OPTIONS = "--min-rows --denied-zones --max-z"
_FORECAST_OPTIONS = (
    "--model-folder --model-name --output --text-output --unseen-weight --strict"
)
_STREAM_OPTIONS = "--inbox --work-folder --every --files-per-batch"


def _load_dump(spark: SparkSession, docs: list[str], output: str) -> None:
    """Load a JSON dump of snapshots into a table, quarantining malformed documents."""
    extraction.load_snapshot_dump(read_dump_files(spark, docs), output)


def _extract_dump(spark: SparkSession, docs: list[str], **options) -> None:
    """Count items sold per zone and day in a JSON dump, quarantining malformed documents."""
    extraction.extract_dump_features(read_dump_files(spark, docs), **options)


def _merge_items(
    spark: SparkSession, reads: list[str], delivery: str, work_folder: str
) -> None:
    """Merge a delivery of reads into the stored item table."""
    reads_df = read_input(spark, reads, schemas.TAG_READS)
    ItemLifecycles(spark, work_folder).merge_delivery(delivery, reads_df)


def _refresh_rates(
    spark: SparkSession, reads: list[str], delivery: str, work_folder: str
) -> None:
    """Incrementally refresh the stored conversion rates from a delivery of reads."""
    reads_df = read_input(spark, reads, schemas.TAG_READS)
    ConversionTable(VersionedTableStore(spark, work_folder)).refresh(delivery, reads_df)


def _run_plan(spark: SparkSession, plan: str, data_dir: str, output: str) -> None:
    """Run a named plan on a data folder and save its result."""
    PLANS[plan](spark, data_dir).write.parquet(output)


def _forecast_one(spark: SparkSession, request: list[str], **options) -> None:
    """Run a single forecast request."""
    forecasting.run_forecast_requests(spark, requests=request, **options)


def _forecast_table(spark: SparkSession, requests: str, **options) -> None:
    """Run all forecast requests in a table."""
    requests_df = read_input(spark, requests, schemas.FORECAST_REQUESTS)
    forecasting.run_forecast_requests(spark, requests=requests_df, **options)


def _run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    work_folder: str,
    every: str | None = None,
    **limit,
) -> None:
    """Run a streaming job until available input is processed, or on a trigger interval."""
    job_class, schema = _STREAMING_JOBS[name]
    if schema is None:
        stream_df = stream_log_files(spark, inbox, **limit)
    else:
        stream_df = stream_parquet(spark, inbox, schema, **limit)
    job_class(spark, work_folder).start(stream_df, every).awaitTermination()


def _stream_forecasts(
    spark: SparkSession,
    model_folder: str,
    inbox: str,
    work_folder: str,
    every: str | None = None,
    **limit,
) -> None:
    """Process a stream of forecast requests."""
    job = ForecastService(
        spark, work_folder, load_model(spark, model_folder, CONVERSION_MODEL)
    )
    stream_df = stream_parquet(spark, inbox, schemas.FORECAST_REQUESTS, **limit)
    job.start(stream_df, every).awaitTermination()


COMMANDS: dict[str, tuple[Callable, str]] = {
    "extract-conversion": (
        extraction.extract_conversion_features,
        "--logs --output --strict --single-file",
    ),
    "extract-zones": (
        extraction.extract_zone_features,
        f"{_SNAPSHOT_OPTIONS} --sold-only --output --text-output",
    ),
    "load-dump": (_load_dump, "--docs --output"),
    "extract-dump": (
        _extract_dump,
        "--docs --start --end --group-id --output --text-output",
    ),
    "train": (
        conversion_training.train_conversion_model,
        "--features --model-folder --iterations --step",
    ),
    "train-converged": (
        conversion_training.train_converged_model,
        "--features --model-folder",
    ),
    "train-stores": (
        conversion_training.train_store_models,
        "--features --model-folder",
    ),
    "train-tree": (
        conversion_training.train_tree_model,
        "--features --model-folder --min-share",
    ),
    "train-table": (
        train_table_model,
        "--features --model-folder --label --fields --iterations --step",
    ),
    "promote": (promote_conversion_model, "--features --model-folder --output"),
    "retrain": (
        conversion_training.retrain_conversion_model,
        "--features --old-folder --new-folder --iterations --step",
    ),
    "clean-zones": (
        zone_training.clean_zone_features,
        f"--features --output {_CLEANING_OPTIONS}",
    ),
    "train-zones": (
        zone_training.train_zone_model,
        f"--features --output {_CLEANING_OPTIONS}",
    ),
    "report-zones": (
        zone_training.report_zone_errors,
        f"--features --output {_CLEANING_OPTIONS}",
    ),
    "diagnose-zones": (
        zone_training.diagnose_zone_model,
        f"--features --output --zone {_CLEANING_OPTIONS}",
    ),
    "validate-zones": (
        zone_training.validate_zone_model,
        f"--features --output --seed --repeats {_CLEANING_OPTIONS}",
    ),
    "forecast": (_forecast_one, f"--request {_FORECAST_OPTIONS}"),
    "forecast-table": (_forecast_table, f"--requests {_FORECAST_OPTIONS}"),
    "forecast-stock": (
        forecasting.forecast_stock_sales,
        "--reads --model-folder --model-name --output --days-ahead --silence-days",
    ),
    "logs-to-forecast": (
        chains.logs_to_forecast,
        "--logs --work-folder --first-day --last-day --strict",
    ),
    "snapshots-to-report": (
        chains.snapshots_to_zone_report,
        f"{_SNAPSHOT_OPTIONS} --work-folder {_CLEANING_OPTIONS}",
    ),
    "merge-items": (_merge_items, "--reads --delivery --work-folder"),
    "refresh-rates": (_refresh_rates, "--reads --delivery --work-folder"),
    "run": (_run_plan, "plan --data-dir --output"),
    "stream": (_run_stream, f"name {_STREAM_OPTIONS}"),
    "stream-forecasts": (_stream_forecasts, f"--model-folder {_STREAM_OPTIONS}"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if "snapshots" in options:
        options["source"] = SnapshotSource(
            options.pop("snapshots"), **_pop_options(options, "format")
        )
    if cleaning_options := _pop_options(options, "min_rows", "denied_zones", "max_z"):
        options["rules"] = CleaningRules(**cleaning_options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aislecast").setLevel(logging.INFO)
    try:
        job(build_session(), **options)
    except BadInputError as error:
        print(f"aislecast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislecast", description="Retail analytics on tag reads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        summary = (job.__doc__ or "").partition("\n")[0].replace("`", "")
        # Suppress omitted options so that the job's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _pop_options(options: dict, *names: str) -> dict:
    return {name: options.pop(name) for name in names if name in options}
