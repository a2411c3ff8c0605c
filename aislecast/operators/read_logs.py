"""Parse exported read logs into valid reads, rejected lines and a per-file audit.

Lines are split on every comma, with no quote handling. The first line of a file is always treated
as its header, as is any identical line in that file. All other lines are reads or rejects.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    grouping,
    lit,
    min_by,
    sha2,
    size,
    split,
    unhex,
    when,
)

from aislecast.errors import raise_if_not_empty
from aislecast.functions.parsing import (
    prevent_filter_pushdown,
    parse_log_timestamp,
    sold_flag,
)
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import Measured, checkpoint_and_measure


@dataclass(frozen=True)
class LogLayout:
    """Zero-based field index of each value in a log line. Other fields are ignored."""

    serial: int = 0
    time: int = 1
    status: int = 4
    zone: int = 5
    item_group: int = 7
    brand: int = 11
    department: int = 13

    @property
    def width(self) -> int:
        """The minimum number of fields in a valid line."""
        return max(astuple(self)) + 1


STANDARD_LAYOUT = LogLayout()
READ_COLUMNS = (
    "file_id",
    "serial",
    "ts",
    "sold",
    "zone",
    "item_group",
    "brand",
    "department",
)


def parse_log_lines(lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT) -> DataFrame:
    """Parse each ``line`` into read columns, with a rejection ``reason`` if it is invalid."""
    # Limit the split to the fields in use, so long trailing remarks are not tokenized.
    tokenized = lines.withColumn(
        "fields", prevent_filter_pushdown(split("line", ",", layout.width + 1))
    )
    timestamped = tokenized.withColumn(
        "ts", prevent_filter_pushdown(parse_log_timestamp(get("fields", layout.time)))
    )
    has_too_few_fields = size("fields") < layout.width
    return timestamped.select(
        *lines.columns,
        when(has_too_few_fields, "too_few_fields")
        .when(col("ts").isNull(), "bad_time")
        .alias("reason"),
        get("fields", layout.serial).alias("serial"),
        "ts",
        sold_flag(get("fields", layout.status)).alias("sold"),
        get("fields", layout.zone).alias("zone"),
        get("fields", layout.item_group).alias("item_group"),
        get("fields", layout.brand).alias("brand"),
        get("fields", layout.department).alias("department"),
    )


def line_digest() -> Column:
    """Return the SHA-256 digest of ``line``, used instead of the full text to compare lines."""
    return unhex(sha2("line", 256))


def as_rejects(lines: DataFrame) -> DataFrame:
    """Project numbered lines that failed to parse onto the quarantine schema."""
    n_fields = size(split("line", ",")).alias("n_fields")
    return lines.select("file_id", "line_no", "line", n_fields, "reason")


class ReadLogs:
    """A set of log files, given as one DataFrame of ``file_id``, ``line_no`` and ``line``."""

    def __init__(self, lines: DataFrame, layout: LogLayout = STANDARD_LAYOUT):
        self._lines = lines
        self._layout = layout
        first_line = min_by("line", "line_no").alias("line")
        self._headers = checkpoint_and_measure(lines.groupBy("file_id").agg(first_line))

    def reads(self, strict: bool = False) -> DataFrame:
        """Return typed reads, including duplicates. If ``strict``, raise on any rejected line."""
        if strict:
            raise_if_not_empty(self.rejects(), "the logs have bad lines")
        # Real headers fail to parse anyway. Only headers that parse as reads need the anti join.
        parseable_headers = self._parsed(self._headers.rows, valid=True).select(
            "file_id", "line"
        )
        lines = self._without(self._lines, self._headers.narrowed_to(parseable_headers))
        return self._parsed(lines, valid=True).select(*READ_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return invalid non-header lines with their file, line number and rejection reason."""
        invalid_lines = self._parsed(self._lines, valid=False).select(
            *self._lines.columns, "reason"
        )
        return as_rejects(self._without(invalid_lines, self._headers))

    def audit(self) -> DataFrame:
        """Report line counts by type, duplicates, cross-file overlap and time range per file.

        A file's shared read count is its distinct reads minus the reads unique to it. Unique reads
        already identify their file, so no join back is needed and only digests are shuffled.
        """
        header_flags = self._headers.narrowed_to(
            self._headers.rows.withColumn("header", lit(True))
        )
        parsed = parse_log_lines(
            lookup(self._lines, header_flags, ["file_id", "line"]), self._layout
        )
        is_header = col("header").isNotNull()
        is_read = ~is_header & col("reason").isNull()
        digest_stats = parsed.groupBy(
            "file_id", when(is_read, line_digest()).alias("read")
        ).agg(
            count("*").alias("n_lines"),
            count_if(is_header).alias("n_header"),
            count_if(is_read).alias("n_reads"),
            F.min(when(is_read, col("ts"))).alias("first_ts"),
        )
        digest_stats = digest_stats.selectExpr(
            "*",
            "file_id AS holder",
            "first_ts AS last_ts",
            "int(n_reads > 0) AS n_distinct",
        )
        agg_funcs = dict.fromkeys(
            ("n_lines", "n_header", "n_reads", "n_distinct"), F.sum
        )
        agg_funcs |= {"first_ts": F.min, "last_ts": F.max}
        file_and_read_stats = digest_stats.groupingSets(
            [["file_id"], ["read"]], "file_id", "read"
        ).agg(
            (grouping("read") == 1).alias("is_file"),
            F.min("holder").alias("holder"),
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
        )
        by_file = file_and_read_stats.filter("is_file OR n_distinct = 1").groupBy(
            "holder"
        )
        totals = [
            F.max(when(col("is_file"), col(name))).alias(name) for name in agg_funcs
        ]
        return by_file.agg(
            count_if(~col("is_file")).alias("n_own"), *totals
        ).selectExpr(
            "holder AS file_id",
            "n_lines",
            "n_header",
            "n_lines - n_header - n_reads AS n_bad",
            "n_reads",
            "n_reads - n_distinct AS n_repeated",
            "n_distinct - n_own AS n_shared",
            "first_ts",
            "last_ts",
        )

    def _parsed(self, lines: DataFrame, valid: bool) -> DataFrame:
        return parse_log_lines(lines, self._layout).filter(
            col("reason").isNull() == valid
        )

    @staticmethod
    def _without(lines: DataFrame, headers: Measured) -> DataFrame:
        return lookup(lines, headers, ["file_id", "line"], "anti")
