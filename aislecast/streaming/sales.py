"""Sales and conversion tables that remain exact with arbitrarily late data.

Such input cannot be watermarked, so item state is persisted in a table rather than in executor
memory. Each micro-batch retracts its items' previous contributions and adds the updated ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast.functions.dates import utc_date
from aislecast.incremental.conversion_table import ConversionTable
from aislecast.incremental.item_table import SNAPSHOT_ORDERING, ItemTable
from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import Transaction
from aislecast.operators.items import FEED_ORDER
from aislecast.operators.snapshots import MERCHANDISE_GROUP_ID, flatten
from aislecast.streaming.base import StreamJob


class LiveZoneSales(StreamJob):
    """Counts items and sales by last-seen UTC day and first zone from streamed nested snapshots."""

    def __init__(
        self, spark: SparkSession, folder: str, group_id: int = MERCHANDISE_GROUP_ID
    ):
        super().__init__(spark, folder)
        self._group_id = group_id
        self.items = ItemTable(self.ledger, SNAPSHOT_ORDERING, ["item_group"])
        self._sales = KeyedTable(
            self.ledger,
            "sales",
            keys="day date, zone string",
            values="n_items bigint, n_sold bigint",
            is_live="n_items > 0",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return flatten(stream_df, group_id=self._group_id)

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        deltas_df = self.items.merge(txn, batch_df).select(
            utc_date("last_ts").alias("day"),
            "zone",
            col("sign").alias("n_items"),
            (col("sign") * col("sold")).alias("n_sold"),
        )
        self._sales.add(txn, deltas_df)

    def result(self) -> DataFrame:
        return self._sales.read()


class LiveConversion(StreamJob):
    """Maintains daily conversion rates per zone and product group from the typed read feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rates = ConversionTable(self.ledger)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("serial", *FEED_ORDER, "status", "zone", "item_group")

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        self._rates.apply_changes(txn, self._rates.take_in(txn, batch_df))

    def result(self) -> DataFrame:
        return self._rates.read()
