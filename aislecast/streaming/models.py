"""Streaming inference and incremental monthly training for the conversion model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast import schemas
from aislecast.functions.dates import year_month_number
from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.learning.forecasting import forecast, summarize_forecasts
from aislecast.learning.models import (
    CONVERSION_MODEL,
    FittedModels,
    LinearModel,
    load_model,
)
from aislecast.learning.moments import Moments
from aislecast.learning.solvers import DEPLOYED_DESCENT, Descent
from aislecast.learning.validation import collect_months
from aislecast.operators.cleaning import filter_finite_labels
from aislecast.operators.requests import OK, parse_requests
from aislecast.sources.tables import empty_table
from aislecast.streaming.base import StreamJob


class ForecastService(StreamJob):
    """Appends forecasts for incoming requests and records each request's validation status."""

    def __init__(self, spark: SparkSession, folder: str, model: LinearModel):
        super().__init__(spark, folder)
        self._model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df)

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        requests_df = txn.append("requests", batch_df)
        txn.append("forecasts", forecast(requests_df, self._model))

    def forecasts(self) -> DataFrame:
        """Return all forecast rows written so far."""
        return self.ledger.read("forecasts", schemas.FORECAST)

    def refused(self) -> DataFrame:
        """Return requests that are malformed or have a reversed range, with their raw arguments."""
        return self._requests().filter(col("verdict") != OK)

    def result(self) -> DataFrame:
        """Return one summary row per request."""
        return summarize_forecasts(self._requests(), self.forecasts())

    def _requests(self) -> DataFrame:
        return self.ledger.read(
            "requests", f"{schemas.FORECAST_REQUESTS}, verdict string"
        )


class MonthlyModelUpdater(StreamJob):
    """Runs gradient descent on each month's features, warm-starting from the previous weights.

    A month must arrive complete, as one file or a folder that is moved into place. Each month's
    model is committed in its own transaction, named after the month, so a resumed run neither
    skips a month nor trains on it twice. Rows for an already trained month are quarantined.
    """

    needs_whole_deliveries = True

    def __init__(
        self, spark: SparkSession, folder: str, descent: Descent = DEPLOYED_DESCENT
    ):
        super().__init__(spark, folder)
        self._descent = descent
        self._months = VersionedTableStore(spark, f"{folder}/months")

    @property
    def learned_months(self) -> list[str]:
        """The months trained on so far, in order, formatted like ``2015-01``."""
        return [txn_name.partition(".")[0] for txn_name in self._months.steps]

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after the model was trained on their month."""
        return self.ledger.read("late_rows", schemas.CONVERSION_FEATURES)

    def model(self, after: str | None = None) -> LinearModel | None:
        """Return the model saved for month ``after`` (the latest by default), or None if absent."""
        if after is None and self.learned_months:
            after = self.learned_months[-1]
        model_paths = self._months.parts(f"model-{after}")
        return (
            load_model(self.ledger.spark, model_paths[0], CONVERSION_MODEL)
            if model_paths
            else None
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_finite_labels(stream_df)

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        monthly_moments = Moments.of(
            batch_df, schemas.CONVERSION_FIELDS, year_month_number()
        )
        latest_model = self.model()
        warm_start, prior_iterations = (
            (latest_model.as_start(), latest_model.iterations)
            if latest_model
            else (None, 0)
        )
        late_months = []
        for month in collect_months(monthly_moments):
            month_label = "{:04d}-{:02d}".format(*divmod(month, 100))
            txn_name = f"{month_label}.batch-{txn.number}"
            if month_label in self.learned_months:
                # The rows are late unless this is a replay of the batch that trained on them.
                if not self._months.has(txn_name):
                    late_months.append(month)
                continue
            fitted_df = self._descent.fit(
                monthly_moments.only(month).named(CONVERSION_MODEL), warm_start
            )
            fitted_df = fitted_df.withColumn(
                "iterations", col("iterations") + prior_iterations
            )
            models = FittedModels(fitted_df, monthly_moments.fields)
            with self._months.step(txn_name) as month_txn:
                models.save(f"{month_txn.folder}/model-{month_label}")
            warm_start = models.table
            prior_iterations = models.most_iterations
        if late_months:
            txn.append(
                "late_rows", batch_df.filter(year_month_number().isin(late_months))
            )

    def result(self) -> DataFrame:
        """Return the latest weights with the cumulative iteration count across all months."""
        latest_model = self.model()
        schema = "field string, value string, weight double, iterations int"
        return (
            latest_model.weight_table()
            if latest_model
            else empty_table(self.ledger.spark, schema)
        )
