"""Read the tracking database's nested snapshots from any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aislecast import schemas
from aislecast.errors import raise_if_not_empty, require_columns
from aislecast.sources.folders import Paths, as_path_list
from aislecast.sources.tables import read_input

DUMP_FORMAT = "dump"
_FORMATS_WITH_SCHEMA = ("parquet", "orc", "avro")
_REQUIRED_COLUMNS = ["time", "value"]


def as_snapshots(dump_df: DataFrame) -> DataFrame:
    """Convert valid dump documents to nested snapshots, preserving predicate pushdown."""
    return dump_df.filter("verdict = 'ok'").selectExpr(
        "doc_id AS snapshot_id",
        "ts AS time",
        "struct(group_id AS groupId, serial AS serialNumber,"
        " struct(struct(zone AS name) AS value) AS zone, struct(item_group AS value) AS sGroup,"
        " struct(status AS value) AS status) AS value",
    )


@dataclass(frozen=True)
class SnapshotSource:
    """Snapshot source configuration: file paths and a format, or a connector and its options.

    The ``dump`` format refers to a table written by ``load_snapshot_dump``.
    """

    paths: Paths = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents with the declared nested schema. Other fields are not loaded."""
        if self.format == DUMP_FORMAT:
            dump_dfs = [
                read_input(spark, path, schemas.LOADED_DOCS)
                for path in as_path_list(self.paths)
            ]
            return as_snapshots(reduce(DataFrame.unionByName, dump_dfs))
        reader = spark.read.format(self.format).options(**self.options)
        has_schema = self.format in _FORMATS_WITH_SCHEMA
        for path in as_path_list(self.paths) if has_schema else ():
            require_columns(reader.load(path).schema, _REQUIRED_COLUMNS, path)
        documents_df = reader.schema(schemas.SNAPSHOTS).load(
            as_path_list(self.paths) or None
        )
        if not has_schema and documents_df.dropna(subset=_REQUIRED_COLUMNS).isEmpty():
            raise_if_not_empty(
                documents_df, f"no document has the members {_REQUIRED_COLUMNS}"
            )
        return documents_df

    def create_view(self, spark: SparkSession, name: str) -> None:
        """Register the documents as a temporary view called ``name``."""
        self.read(spark).createOrReplaceTempView(name)


def read_dump_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a JSON Lines dump into ``file`` and ``doc`` columns, without validation.

    Lines have no ``doc_id``, so an item's snapshots with equal timestamps are ordered by value.
    """
    lines_df = spark.read.text(as_path_list(paths))
    return lines_df.selectExpr(
        "_metadata.file_path AS file", "bigint(NULL) AS doc_id", "value AS doc"
    )
