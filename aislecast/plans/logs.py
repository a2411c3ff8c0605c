"""Parsing and validation of the text logs archived in ``read_log_lines``."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators.read_logs import ReadLogs
from aislecast.sources.folders import create_scratch_folder
from aislecast.sources.tables import read_table, write_parquet

WITH_LOG_LINES = r"""
    WITH split AS (
        SELECT *, string_split(line, ',') AS f,
               line = first(line) OVER (PARTITION BY file_id ORDER BY line_no) AS is_header
        FROM read_log_lines
    ),
    lines AS (
        SELECT *, CASE
            WHEN NOT is_header AND len(f) >= 14 AND regexp_full_match(
                f[2], '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?')
            THEN try_strptime(regexp_replace(f[2], '/(\d\d) ', '/20\1 '),
                              ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
            END AS ts
        FROM split
    ),
    reads AS (
        SELECT file_id, f[1] AS serial, ts, (f[5] = 'Sold')::INT AS sold, f[6] AS zone,
               f[8] AS item_group, f[12] AS brand, f[14] AS department
        FROM lines WHERE ts IS NOT NULL
    )
"""


def _read_log_archive(spark: SparkSession, data_dir: str) -> ReadLogs:
    return ReadLogs(read_table(spark, data_dir, "read_log_lines"))


def parse_read_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse all logs into one typed table of reads; fail on a malformed line if ``strict``."""
    return _read_log_archive(spark, data_dir).reads(strict)


PARSE_READ_LOG_SQL = f"{WITH_LOG_LINES} FROM reads"


def read_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable lines with their file ID, line number and rejection reason."""
    rejects = _read_log_archive(spark, data_dir).rejects()
    return write_parquet(rejects, f"{create_scratch_folder(spark)}/quarantine")


READ_LOG_REJECTS_SQL = f"""{WITH_LOG_LINES}
    SELECT file_id, line_no, line, len(f)::INT AS n_fields,
           if(len(f) < 14, 'too_few_fields', 'bad_time') AS reason
    FROM lines WHERE NOT is_header AND ts IS NULL
"""


def read_log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers, malformed lines, duplicates, cross-file overlap and time range per file."""
    return _read_log_archive(spark, data_dir).audit()


READ_LOG_FILE_AUDIT_SQL = f"""{WITH_LOG_LINES},
    shared AS (
        SELECT line FROM lines WHERE ts IS NOT NULL GROUP BY line HAVING count(DISTINCT file_id) > 1
    )
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_header) AS n_header,
           count(*) FILTER (NOT is_header AND ts IS NULL) AS n_bad, count(ts) AS n_reads,
           count(ts) - count(DISTINCT line) FILTER (ts IS NOT NULL) AS n_repeated,
           count(DISTINCT line) FILTER (ts IS NOT NULL AND line IN (FROM shared)) AS n_shared,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM lines GROUP BY file_id
"""
