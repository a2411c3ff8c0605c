"""Versioned Parquet tables that are updated together in named, atomic transactions.

Each transaction is a folder, ``<number>-<name>``, that is staged and then committed with a single
rename. It contains a ``<table>`` subfolder for each table that it replaces and ``<table>.added``
for each that it appends to. Commits are therefore atomic, and a resumed job can use the name to
skip a committed transaction. A store supports only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislecast.sources.folders import StagingFolder, list_visible_children
from aislecast.sources.tables import read_parquet, write_parquet

_ADDED_SUFFIX = ".added"
_TRANSACTION_FOLDER_PATTERN = re.compile(r"\d{9}-([\w.-]+)")


@dataclass(frozen=True)
class Transaction:
    """An open transaction. DataFrames returned by its methods are valid until it ends."""

    number: int
    folder: str

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, and return them as written."""
        return write_parquet(rows, f"{self.folder}/{table}{_ADDED_SUFFIX}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows``, and return them as written."""
        return write_parquet(rows, f"{self.folder}/{table}")


class VersionedTableStore:
    """The tables in ``folder`` as of the last committed transaction."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._steps: dict[str, str] = {}
        self._parts: dict[str, list[str]] = defaultdict(list)
        self._outdated: dict[str, list[str]] = defaultdict(list)
        self._own_drafts: dict[str, StagingFolder] = {}
        for subfolder in list_visible_children(spark, folder):
            if match := _TRANSACTION_FOLDER_PATTERN.fullmatch(subfolder):
                self._record(match[1], f"{self.folder}/{subfolder}")

    @property
    def steps(self) -> list[str]:
        """The names of the committed transactions, oldest first."""
        return list(self._steps)

    @property
    def tables(self) -> list[str]:
        """The names of the tables written so far."""
        return sorted(self._parts)

    def has(self, name: str) -> bool:
        """Return whether the named transaction has been committed."""
        return name in self._steps

    def parts(self, table: str) -> list[str]:
        """Return the folders that make up the current version of a table."""
        return list(self._parts.get(table, ()))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it has never been written."""
        return read_parquet(self.spark, self.parts(table), schema)

    def read_added(self, name: str, table: str, schema: StructType | str) -> DataFrame:
        """Return the rows that the named transaction appended to a table."""
        return read_parquet(
            self.spark, f"{self._steps[name]}/{table}{_ADDED_SUFFIX}", schema
        )

    @contextmanager
    def step(self, name: str) -> Iterator[Transaction]:
        """Open a transaction that is committed only if the ``with`` block succeeds."""
        txn_number = len(self._steps)
        subfolder = f"{txn_number:09d}-{name}"
        if self.has(name) or not _TRANSACTION_FOLDER_PATTERN.fullmatch(subfolder):
            raise ValueError(
                f"{name!r} is taken, or is not made of letters, digits, '.' and '-'"
            )
        staging = StagingFolder(self.spark, f"{self.folder}/{subfolder}")
        yield Transaction(txn_number, staging.folder)
        staging.publish()
        self._own_drafts[staging.folder] = staging
        self._record(name, staging.folder)

    def _record(self, name: str, folder: str) -> None:
        self._steps[name] = folder
        # Appends sort last, so iterate in reverse: a replacement in the same transaction already
        # includes the appended rows and must be applied after them.
        for subfolder in reversed(list_visible_children(self.spark, folder)):
            table = subfolder.removesuffix(_ADDED_SUFFIX)
            if table == subfolder:
                self._retire(table)
            self._parts[table].append(f"{folder}/{subfolder}")

    def _retire(self, table: str) -> None:
        """Retain the version being replaced for active readers, and delete the one before it.

        Only data written by this instance is deleted; versions from earlier runs are retained.
        """
        for part in self._outdated[table]:
            folder, _, subfolder = part.rpartition("/")
            if folder in self._own_drafts:
                self._own_drafts[folder].discard(subfolder)
        self._outdated[table], self._parts[table] = self._parts[table], []
