"""End-to-end pipelines whose stages pass data through subfolders of a shared work folder.

A stage's folder is published only after the stage completes. Rerunning a pipeline on the same
work folder skips completed stages and runs the rest. A stage written with different arguments
raises an error. New data at the same input path is not detected and requires a new work folder.
"""

import hashlib
import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aislecast import schemas
from aislecast.jobs.conversion_training import train_conversion_model
from aislecast.jobs.extraction import extract_conversion_features, extract_zone_features
from aislecast.jobs.forecasting import run_forecast_requests
from aislecast.jobs.zone_training import report_zone_errors
from aislecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from aislecast.operators.requests import ALL_VALUES
from aislecast.operators.snapshots import MERCHANDISE_GROUP_ID
from aislecast.sources.folders import (
    Paths,
    as_path_list,
    create_marker,
    exists,
    publishing,
)
from aislecast.sources.snapshots import SnapshotSource
from aislecast.sources.tables import read_parquet

_log = logging.getLogger(__name__)


def logs_to_forecast(
    spark: SparkSession,
    logs: Paths,
    work_folder: str,
    *,
    first_day: date,
    last_day: date,
    strict: bool = False,
) -> DataFrame:
    """Extract features from text logs, train a model, and forecast every zone and product group."""
    if not date(2000, 1, 1) <= first_day <= last_day <= date(2099, 12, 31):
        raise ValueError(
            "a forecast range must run forwards, within the years 2000 to 2099"
        )
    extraction_folder = _run_stage(
        spark,
        f"{work_folder}/extracted",
        [as_path_list(logs), strict],
        lambda output: extract_conversion_features(spark, logs, output, strict=strict),
    )
    model_folder = _run_stage(
        spark,
        f"{work_folder}/model",
        [],
        lambda output: train_conversion_model(
            spark, f"{extraction_folder}/features", output
        ),
    )
    request = [f"{first_day:%d/%m/%y}", f"{last_day:%d/%m/%y}", ALL_VALUES, ALL_VALUES]
    forecast_folder = _run_stage(
        spark,
        f"{work_folder}/answers",
        request,
        lambda output: run_forecast_requests(
            spark, model_folder, request, output=output
        ),
    )
    return read_parquet(spark, f"{forecast_folder}/forecast", schemas.FORECAST).drop(
        "request_id", "row_no"
    )


def snapshots_to_zone_report(
    spark: SparkSession,
    source: SnapshotSource,
    work_folder: str,
    *,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    group_id: int = MERCHANDISE_GROUP_ID,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Extract zone sales from snapshots, fit a model, and return actual and predicted sales."""
    extraction_folder = _run_stage(
        spark,
        f"{work_folder}/extracted",
        [source, start, end, group_id],
        lambda output: extract_zone_features(
            spark, source, output, start=start, end=end, group_id=group_id
        ),
    )
    report_folder = _run_stage(
        spark,
        f"{work_folder}/report",
        [rules],
        lambda output: report_zone_errors(
            spark, f"{extraction_folder}/features", output, rules=rules
        ),
    )
    schema = f"{schemas.CALENDAR_DDL}, zone string, actual double, predicted double"
    return read_parquet(spark, f"{report_folder}/predictions", schema)


def _run_stage(
    spark: SparkSession,
    folder: str,
    arguments: list,
    write_into: Callable[[str], object],
) -> str:
    marker = f"_arguments-{hashlib.sha256(repr(arguments).encode()).hexdigest()}"
    if exists(spark, f"{folder}/{marker}"):
        _log.info("reusing the finished stage %s", folder)
    elif exists(spark, folder):
        raise FileExistsError(
            f"{folder} was made with other arguments; use a new work folder"
        )
    else:
        with publishing(spark, folder) as staging_folder:
            write_into(staging_folder)
            create_marker(spark, f"{staging_folder}/{marker}")
    return folder
