"""Upkeep of the warehouse: its change history, repeated loads, and new columns.

Each job writes a new table into its run folder and leaves the stored warehouse as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.contract import ID_COLUMN, KEY_COLUMN
from feedloom.operators.history import VERSION_COLUMNS, posting_periods
from feedloom.operators.repair import UNDECLARED_FIELDS, superseded_copies, with_undeclared_fields
from feedloom.plans.runs import duck_date_rule
from feedloom.plans.tables import read_contract, read_table
from feedloom.plans.transform import cleaned_cells_sql
from feedloom.session import run_folder
from feedloom.sources.warehouse import read_stage, write_stage


def posting_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes what each posting said from which day to which, with all cleaned columns per period.

    Loads drop newer versions of known postings; this table keeps them.
    """
    path = f"{run_folder(spark, 'history')}/posting_history"
    write_stage(posting_periods(read_table(spark, folder, "feed_postings"), read_contract(spark, folder)), path)
    return read_stage(spark, path).select(KEY_COLUMN, "valid_from", "valid_to", "changed_columns")


def repair_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the warehouse with one row per posting; returns the removed rows and what stands for them."""
    run_dir = run_folder(spark, "repair")
    warehouse = read_table(spark, folder, "warehouse_postings")
    write_stage(superseded_copies(warehouse), f"{run_dir}/removed")
    removed = read_stage(spark, f"{run_dir}/removed")
    write_stage(warehouse.join(removed.select(ID_COLUMN), ID_COLUMN, "left_anti").select(*warehouse.columns), f"{run_dir}/warehouse")
    return removed


def add_undeclared_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the warehouse with the four feed fields that it lacks, filled for the postings it holds."""
    path = f"{run_folder(spark, 'fields')}/warehouse"
    write_stage(with_undeclared_fields(read_table(spark, folder, "warehouse_postings"), read_table(spark, folder, "feed_postings")), path)
    return read_stage(spark, path).select(ID_COLUMN, KEY_COLUMN, *UNDECLARED_FIELDS)


# Reference SQL (DuckDB dialect, input tables as views under their names).

# Every cleaned cell of each date's version, compared with the same cell of the date before.
POSTING_CHANGE_HISTORY_SQL = cleaned_cells_sql(f"""
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY posting_id, day ORDER BY sequence_number DESC NULLS LAST) AS place
    FROM (SELECT *, {duck_date_rule("date")} AS day FROM feed_postings WHERE _corrupt_record IS NULL AND posting_id <> ''))
  WHERE place = 1 AND day IS NOT NULL""", carried="day,") + f""",
merged AS (
  SELECT key, day, column_name,
    CASE WHEN rule IN ('integer', 'integer_code') OR target_type = 'bigint'
         THEN CAST(max(TRY_CAST(v AS HUGEINT)) AS VARCHAR) ELSE max(v) END AS v
  FROM cleaned GROUP BY key, day, column_name, rule, target_type),
steps AS (
  SELECT *, lag(v) OVER dates AS earlier, row_number() OVER dates AS step
  FROM merged WINDOW dates AS (PARTITION BY key, column_name ORDER BY day)),
periods AS (
  SELECT key, day, min(step) AS step, string_agg(column_name, ',' ORDER BY column_name) FILTER (
    step > 1 AND v IS DISTINCT FROM earlier AND column_name NOT IN {VERSION_COLUMNS}) AS changed
  FROM steps GROUP BY key, day)
SELECT key AS posting_id, day AS valid_from, lead(day) OVER (PARTITION BY key ORDER BY day) - 1 AS valid_to,
  changed AS changed_columns
FROM periods WHERE step = 1 OR changed IS NOT NULL
"""

REPAIRED_DUPLICATES_SQL = """
WITH rows AS (
  SELECT id, posting_id, date, sequence_number,
    CASE WHEN posting_id <> '' THEN 'k' || posting_id
         ELSE 'r' || CAST(json_merge_patch(to_json(w), '{"id": null}') AS VARCHAR) END AS same
  FROM warehouse_postings w)
SELECT id, posting_id, kept_id FROM (
  SELECT id, posting_id, first_value(id) OVER (
    PARTITION BY same ORDER BY date DESC NULLS LAST, sequence_number DESC NULLS LAST, id DESC) AS kept_id
  FROM rows)
WHERE id <> kept_id
"""

ADDED_FIELDS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY posting_id ORDER BY {duck_date_rule("date")} DESC NULLS LAST,
                                                            sequence_number DESC NULLS LAST) AS place
    FROM feed_postings WHERE _corrupt_record IS NULL AND posting_id IS NOT NULL)
  WHERE place = 1),
fields AS (
  SELECT posting_id AS key, max(duplicate) AS duplicate, max({duck_date_rule("first_posting")}) AS first_posting,
    max(nullif(organization, '')) AS organization,
    max(nullif(array_to_string(list_filter(professional_skill_terms, lambda term: term IS NOT NULL), ','), ''))
      AS professional_skill_terms
  FROM latest GROUP BY posting_id)
SELECT id, posting_id, f.duplicate, f.first_posting, f.organization, f.professional_skill_terms
FROM warehouse_postings LEFT JOIN fields f ON posting_id = key
"""
