"""A job's clock: the high-water mark of input time, stored with its tables to survive restarts."""

from pyspark.sql.functions import lit

from aislecast.incremental.ledger import VersionedTableStore, Transaction
from aislecast.sources.tables import single_row_df


def read_clock(store: VersionedTableStore) -> int | None:
    """Return the stored clock value, or None if it has not been set."""
    row = store.read("clock", "reading bigint").first()
    return None if row is None else row.reading


def advance_clock(
    store: VersionedTableStore, txn: Transaction, observed_time: int
) -> tuple[int | None, int]:
    """Advance the clock to ``observed_time`` if it is later. Return the old and new values."""
    previous_clock = read_clock(store)
    if previous_clock is not None and previous_clock >= observed_time:
        return previous_clock, previous_clock
    txn.replace(
        "clock",
        single_row_df(store.spark).select(
            lit(observed_time).cast("long").alias("reading")
        ),
    )
    return previous_clock, observed_time
