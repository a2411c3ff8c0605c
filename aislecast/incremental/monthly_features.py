"""Feature storage partitioned by month, so that individual months can be re-extracted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast import schemas
from aislecast.functions.dates import period_key
from aislecast.incremental.ledger import VersionedTableStore
from aislecast.sources.tables import read_parquet

_PARTITION_COLUMN = "saved_month"


class MonthlyFeatures:
    """Monthly feature partitions, each read from the latest transaction that wrote it.

    A partition is replaced by committing a new folder, never by overwriting it in place.
    A failed write therefore loses no data, and concurrent readers are unaffected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = schemas.ZONE_FEATURES
    ):
        self._ledger = VersionedTableStore(spark, folder)
        self._schema = schema

    @property
    def periods(self) -> list[str]:
        """The saved months, oldest first, such as ``2016-01``."""
        return [
            table.removeprefix(f"{_PARTITION_COLUMN}=") for table in self._ledger.tables
        ]

    def save(self, features_df: DataFrame) -> None:
        """Replace only the monthly partitions present in ``features_df``, in a single pass."""
        with_period_df = features_df.withColumn("period", period_key())
        with self._ledger.step(f"save-{len(self._ledger.steps) + 1}") as txn:
            writer = with_period_df.withColumn(_PARTITION_COLUMN, col("period")).write
            writer.partitionBy(_PARTITION_COLUMN).parquet(txn.folder)

    def paths(self, periods: Sequence[str] | None = None) -> list[str]:
        """Return the current partition paths of ``periods`` (default: all) for training jobs."""
        selected_periods = (
            self.periods if periods is None else list(dict.fromkeys(periods))
        )
        if missing := set(selected_periods) - set(self.periods):
            raise LookupError(f"no features are saved for {sorted(missing)}")
        return [
            self._ledger.parts(f"{_PARTITION_COLUMN}={period}")[0]
            for period in selected_periods
        ]

    def load(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Load the features for ``periods`` (default: all), including the ``period`` column."""
        schema = f"period string, {self._schema}"
        return read_parquet(self._ledger.spark, self.paths(periods), schema)
