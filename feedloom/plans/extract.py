"""Extract jobs: reading the feed and finding the records the warehouse lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN
from feedloom.functions import lookback_window
from feedloom.operators.audit import unexpected_fields
from feedloom.operators.changes import extract_changes, new_records
from feedloom.operators.profile import preview
from feedloom.plans.runs import RUN_DATE, feed_of_selection
from feedloom.plans.tables import read_contract, read_table
from feedloom.session import run_folder
from feedloom.sources import listing as files
from feedloom.sources.feed import infer_line_schema, line_fields, line_reject_reasons, parse_lines
from feedloom.sources.warehouse import read_stage, write_stage

DELTA_COLUMNS = ("source_path", KEY_COLUMN, DATE_COLUMN, SEQUENCE_COLUMN, CORRUPT_COLUMN)


def selected_feed(spark: SparkSession, folder: str, months: int = 6, per_folder: int = 2) -> DataFrame:
    selected = files.select_feed_files(read_table(spark, folder, "feed_files"), months, per_folder)
    return feed_of_selection(read_table(spark, folder, "feed_postings"), selected)


def read_selected_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the scheduled run's files, in the contract's raw schema."""
    return selected_feed(spark, folder)


def prototype_feed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file of the six latest folders as one table; the first 20 records."""
    listing = read_table(spark, folder, "feed_files")
    selected = files.select_feed_files(listing, 6, None)
    feed = feed_of_selection(read_table(spark, folder, "feed_postings"), selected, bounded=False)
    return preview(feed, 20)


def history_in_window(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE, days: int = 180) -> DataFrame:
    """Warehouse rows dated inside the run's lookback window: ``id, posting_id, date``."""
    wh = read_table(spark, folder, "warehouse_postings")
    start, end = lookback_window(as_of, days)
    return wh.where(F.col(DATE_COLUMN).between(F.lit(start), F.lit(end))).select("id", KEY_COLUMN, DATE_COLUMN)


def extract_delta(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE, days: int = 180) -> DataFrame:
    """The selected feed's records whose key the windowed history lacks."""
    history = read_table(spark, folder, "warehouse_postings").select(KEY_COLUMN, DATE_COLUMN)
    return extract_changes(selected_feed(spark, folder), history, as_of, days)


def extract_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The extract job: selected feed records whose key the windowed history lacks.

    The whole records are written as the delta stage (replacing any earlier one, even
    when empty); the returned rows are read back from it.
    """
    stage = f"{run_folder(spark, 'extract')}/delta"
    write_stage(extract_delta(spark, folder), stage)
    return read_stage(spark, stage).select(*DELTA_COLUMNS)


def staged_delta_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the extracted delta as a Parquet stage and reads it back for the next job."""
    stage = f"{run_folder(spark, 'delta')}/delta"
    delta = extract_delta(spark, folder)
    write_stage(delta, stage)
    return read_stage(spark, stage).select(*delta.columns)


def unknown_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records whose key appears nowhere in the warehouse (NULL keys always kept)."""
    feed = read_table(spark, folder, "feed_postings")
    known = read_table(spark, folder, "warehouse_postings").select(KEY_COLUMN)
    return new_records(feed, known).select(*DELTA_COLUMNS)


def quarantine_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that could not be read into the declared schema."""
    feed = read_table(spark, folder, "feed_postings")
    return feed.where(F.col(CORRUPT_COLUMN).isNotNull()).select("source_path", KEY_COLUMN, CORRUPT_COLUMN)


def parse_incoming_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the incoming drop's lines with the contract's raw schema."""
    lines = read_table(spark, folder, "feed_lines").select("path", "line_number", "line")
    parsed = parse_lines(lines, read_contract(spark, folder))
    # A corrupt line's fields are whatever the parser got to before it failed; only the
    # line itself is meaningful, so the other fields are reported as NULL.
    readable = F.col(CORRUPT_COLUMN).isNull()
    return parsed.select(
        "path",
        "line_number",
        *[F.when(readable, F.col(c)).alias(c) for c in (KEY_COLUMN, DATE_COLUMN, SEQUENCE_COLUMN)],
        CORRUPT_COLUMN,
    )


def incoming_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming lines that cannot be loaded, with ``malformed`` or ``wrong_shape``."""
    lines = read_table(spark, folder, "feed_lines").select("path", "line_number", "line")
    return line_reject_reasons(lines, read_contract(spark, folder))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One merged schema over every incoming line: ``field, data_type, lines``."""
    return infer_line_schema(read_table(spark, folder, "feed_lines"))


def unexpected_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of the incoming lines that the contract does not declare."""
    fields = line_fields(read_table(spark, folder, "feed_lines"))
    return unexpected_fields(fields, read_contract(spark, folder))


# Reference SQL (DuckDB dialect, input tables as views under their names).

_SELECTED_FEED_SQL = """
SELECT f.* FROM feed_postings f
WHERE f.source_path IN (
  SELECT path FROM (
    SELECT folder, path, row_number() OVER (PARTITION BY folder ORDER BY path) AS file_rank
    FROM feed_files WHERE ends_with(path, '.jsonl.gz'))
  WHERE file_rank <= 2
    AND folder IN (SELECT DISTINCT folder FROM feed_files ORDER BY folder DESC LIMIT 6))
"""

HISTORY_IN_WINDOW_SQL = """
SELECT id, posting_id, date FROM warehouse_postings
WHERE date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
"""

NEW_POSTINGS_OF_SELECTED_FILES_SQL = f"""
SELECT source_path, posting_id, date, sequence_number, _corrupt_record
FROM ({_SELECTED_FEED_SQL})
WHERE posting_id IS NULL OR posting_id NOT IN (
  SELECT posting_id FROM warehouse_postings
  WHERE posting_id IS NOT NULL AND date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31')
"""

UNKNOWN_FEED_ROWS_SQL = """
SELECT source_path, posting_id, date, sequence_number, _corrupt_record
FROM feed_postings
WHERE posting_id IS NULL OR posting_id NOT IN (
  SELECT posting_id FROM warehouse_postings WHERE posting_id IS NOT NULL)
"""

CORRUPT_RECORDS_SQL = """
SELECT source_path, posting_id, _corrupt_record FROM feed_postings
WHERE _corrupt_record IS NOT NULL
"""

# Lines that are JSON objects but hold a value whose shape the contract's raw type
# refuses: text or a list where an object belongs, a non-list where a list belongs,
# a non-object list item, a non-integer bigint or a non-boolean boolean.
_SHAPED_LINES_SQL = r"""
WITH lines AS (SELECT path, line_number, line FROM feed_lines WHERE NOT regexp_matches(line, '^\s*$')),
shaped AS (
  SELECT l.path, l.line_number,
         bool_or(CASE c.raw_type
           WHEN 'code' THEN json_type(l.line, '$.' || c.column_name) NOT IN ('OBJECT', 'NULL')
           WHEN 'array<code>' THEN json_type(l.line, '$.' || c.column_name) NOT IN ('ARRAY', 'NULL')
             OR (json_type(l.line, '$.' || c.column_name) = 'ARRAY' AND coalesce(list_bool_or(list_transform(
                   CAST(json_extract(l.line, '$.' || c.column_name) AS JSON[]),
                   lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))), false))
           WHEN 'bigint' THEN json_type(l.line, '$.' || c.column_name) NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           WHEN 'boolean' THEN json_type(l.line, '$.' || c.column_name) NOT IN ('BOOLEAN', 'NULL')
           ELSE false END) AS wrong
  FROM lines l, contract_columns c
  WHERE c.raw_type IS NOT NULL AND json_valid(l.line) AND json_type(l.line) = 'OBJECT'
  GROUP BY l.path, l.line_number),
classified AS (
  SELECT l.path, l.line_number, l.line,
         CASE WHEN NOT json_valid(l.line) OR json_type(l.line) <> 'OBJECT' THEN 'malformed'
              WHEN s.wrong THEN 'wrong_shape' END AS reason
  FROM lines l LEFT JOIN shaped s USING (path, line_number))
"""

INCOMING_LINE_REJECTS_SQL = _SHAPED_LINES_SQL + """
SELECT path, line_number, line, reason FROM classified WHERE reason IS NOT NULL
"""

PARSED_INCOMING_LINES_SQL = _SHAPED_LINES_SQL + """
SELECT path, line_number,
       CASE WHEN reason IS NULL THEN json_extract_string(line, '$.posting_id') END AS posting_id,
       CASE WHEN reason IS NULL THEN json_extract_string(line, '$.date') END AS date,
       CASE WHEN reason IS NULL THEN CAST(json_extract(line, '$.sequence_number') AS BIGINT) END
         AS sequence_number,
       CASE WHEN reason IS NOT NULL THEN line END AS _corrupt_record
FROM classified
"""

UNDECLARED_FIELDS_SQL = """
WITH objects AS (SELECT line FROM feed_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
fields AS (SELECT line, unnest(json_keys(line)) AS field FROM objects)
SELECT field, count(*) FILTER (WHERE json_type(line, '$."' || field || '"') <> 'NULL') AS lines
FROM fields
WHERE field NOT IN (SELECT column_name FROM contract_columns)
GROUP BY field
"""

SELECTED_FEED_RECORDS_SQL = _SELECTED_FEED_SQL

NEW_RECORDS_OF_SELECTED_FILES_SQL = f"""
SELECT * FROM ({_SELECTED_FEED_SQL})
WHERE posting_id IS NULL OR posting_id NOT IN (
  SELECT posting_id FROM warehouse_postings
  WHERE posting_id IS NOT NULL AND date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31')
"""
