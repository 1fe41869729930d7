"""Batch load of an incoming drop delivered as rows of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.drift import schema_drift
from feedloom.plans.extract import _SHAPED_LINES_SQL
from feedloom.plans.load import appended_rows, load_postings, parsed_once
from feedloom.plans.runs import duck_date_rule, run_warehouse
from feedloom.plans.tables import read_contract, read_table
from feedloom.plans.transform import BREACH_SQL, CLEANED_VALUE_SQL
from feedloom.session import run_folder
from feedloom.sources.feed import parse_lines


def incoming_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the whole incoming drop at once: parse, quarantine, append unseen postings.

    Corrupt lines and lines without a key go to the quarantine with path and line
    number; keys the warehouse holds at any date are skipped.
    """
    run_dir = run_folder(spark, "incoming")
    contract = read_contract(spark, folder)
    target = run_warehouse(folder, run_dir)
    lines = read_table(spark, folder, "feed_lines").select("path", "line_number", "line")
    parsed = parsed_once(spark, parse_lines(lines, contract), run_dir)
    result = load_postings(spark, parsed, target, contract, run_dir, origin=("path", "line_number"))
    return appended_rows(result)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types in each delivery folder against the contract's raw schema."""
    return schema_drift(read_table(spark, folder, "feed_lines").select("path", "line"), read_contract(spark, folder))


# Reference SQL (DuckDB dialect, input tables as views under their names): readable
# lines with a key the warehouse lacks, the latest version per key, the contract's
# rules and checks on every cell, and ids above the warehouse's greatest.
INCOMING_LOAD_SQL = _SHAPED_LINES_SQL + f""",
good AS (
  SELECT line, json_extract_string(line, '$.posting_id') AS key,
         {duck_date_rule("json_extract_string(line, '$.date')")} AS d,
         TRY_CAST(json_extract(line, '$.sequence_number') AS BIGINT) AS seq
  FROM classified WHERE reason IS NULL),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY d DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM good
    WHERE key IS NOT NULL AND key <> ''
      AND key NOT IN (SELECT posting_id FROM warehouse_postings WHERE posting_id IS NOT NULL))
  WHERE rn = 1),
cells AS (
  SELECT k.key, c.column_name, c.rule, c.rule_arg, c.target_type, c.max_length,
         CASE WHEN c.rule IN ('code', 'integer_code')
                THEN json_extract_string(k.line, '$.' || c.column_name || '.value')
              ELSE json_extract_string(k.line, '$.' || c.column_name) END AS raw
  FROM kept k, contract_columns c
  WHERE c.target_type IN ('varchar', 'int')),
cleaned AS (SELECT key, target_type, max_length, {CLEANED_VALUE_SQL} AS v FROM cells)
SELECT key AS posting_id,
       (SELECT coalesce(max(id), 0) FROM warehouse_postings)
         + row_number() OVER (ORDER BY d NULLS FIRST, key) AS id,
       d AS date, seq AS sequence_number
FROM kept
WHERE key NOT IN (SELECT key FROM cleaned WHERE {BREACH_SQL})
"""
