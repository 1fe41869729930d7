"""Transform jobs: the cleaned postings and what the contract says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.contract import DATE_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN
from feedloom.operators.profile import null_profile
from feedloom.operators.rules import normalize_postings as normalize
from feedloom.operators.validate import tag_violations, violations_of
from feedloom.plans.tables import read_contract, read_table
from feedloom.session import run_folder
from feedloom.sources.warehouse import read_stage, write_stage


def cleaned(spark: SparkSession, folder: str, sort: bool = False) -> DataFrame:
    return normalize(read_table(spark, folder, "feed_postings"), read_contract(spark, folder), sort=sort)


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The transform job: one cleaned row per key, written as the clean stage in date order.

    The stage holds the 80 contract columns in contract order, even when empty.
    """
    stage = f"{run_folder(spark, 'clean')}/clean"
    write_stage(cleaned(spark, folder, sort=True), stage)
    return read_stage(spark, stage).select(KEY_COLUMN, DATE_COLUMN, SEQUENCE_COLUMN)


def cleaned_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL profile of the cleaned postings, where blanks and failed casts are missing."""
    return null_profile(cleaned(spark, folder)).select("Labels", "Null_Counts", "Null_Percentages")


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned value the warehouse contract would refuse, with column and reason."""
    contract = read_contract(spark, folder)
    return violations_of(tag_violations(cleaned(spark, folder), contract))


# Reference SQL (DuckDB dialect, input tables as views under their names): the kept
# version of every key, with the date rule written out independently.

_DATE_TEXT = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*$"
_DATE_RULE = (
    "CASE WHEN regexp_matches(date, '" + _DATE_TEXT + "') THEN CAST(try_strptime("
    "regexp_extract(date, '" + _DATE_TEXT + "', 1) || '-' || "
    "coalesce(nullif(regexp_extract(date, '" + _DATE_TEXT + "', 2), ''), '1') || '-' || "
    "coalesce(nullif(regexp_extract(date, '" + _DATE_TEXT + "', 3), ''), '1'), '%Y-%m-%d') AS DATE) END"
)

KEPT_POSTING_VERSIONS_SQL = f"""
SELECT nullif(posting_id, '') AS posting_id, d AS date, sequence_number
FROM (SELECT posting_id, d, sequence_number,
             row_number() OVER (PARTITION BY nullif(posting_id, '')
                                ORDER BY d DESC NULLS LAST, sequence_number DESC NULLS LAST) AS rn
      FROM (SELECT posting_id, sequence_number, {_DATE_RULE} AS d FROM feed_postings))
WHERE rn = 1
"""

_INT_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _int_rule(x: str, target: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_INT_TEXT}') THEN TRY_CAST("
        rf"regexp_extract({x}, '^\s*([+-]?)', 1) || '0' || regexp_extract({x}, '^\s*[+-]?(\d*)', 1)"
        f" AS {target}) END"
    )


# A raw value (``raw``) cleaned by its contract row's rule, as text; ``rule``,
# ``rule_arg`` and ``max_length`` come from the contract row.
CLEANED_VALUE_SQL = f"""CASE rule
           WHEN 'integer' THEN CAST({_int_rule("raw", "BIGINT")} AS VARCHAR)
           WHEN 'integer_code' THEN CAST({_int_rule("raw", "INTEGER")} AS VARCHAR)
           WHEN 'date' THEN CAST({_DATE_RULE.replace("(date", "(raw")} AS VARCHAR)
           WHEN 'first_items' THEN nullif(CASE WHEN rule_arg IS NULL THEN raw
                ELSE array_to_string(list_slice(string_split(raw, ','), 1, rule_arg), ',') END, '')
           WHEN 'clip' THEN nullif(substring(raw, 1, coalesce(rule_arg, max_length, length(raw))), '')
           ELSE nullif(raw, '') END"""

# Whether a cleaned value ``v`` breaks its column's width or 32-bit range.
BREACH_SQL = """((target_type = 'varchar' AND length(v) > max_length)
   OR (target_type = 'int' AND TRY_CAST(v AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647))"""


# Every cleaned cell of the rows that ``kept`` selects as text, one row per (posting, column):
# the raw value is read by column name from the row's JSON form and the column's rule is
# applied to it. ``carried`` names further columns of ``kept`` to keep, each followed by a comma.
def cleaned_cells_sql(kept: str, carried: str = "") -> str:
    return f"""
WITH kept AS ({kept}),
cells AS (
  SELECT {carried} nullif(k.posting_id, '') AS key, c.column_name, c.rule, c.rule_arg, c.target_type, c.max_length,
         CASE WHEN c.rule IN ('code', 'integer_code')
                THEN json_extract_string(to_json(k), '$.' || c.column_name || '.value')
              WHEN c.rule = 'join_list'
                THEN CASE WHEN json_type(to_json(k), '$.' || c.column_name) = 'ARRAY' THEN
                       array_to_string(list_filter(list_transform(
                         CAST(json_extract(to_json(k), '$.' || c.column_name) AS JSON[]),
                         lambda item: json_extract_string(item, '$.value')),
                         lambda v: v IS NOT NULL), ',') ELSE '' END
              ELSE json_extract_string(to_json(k), '$.' || c.column_name) END AS raw
  FROM kept k, contract_columns c
  WHERE c.rule <> 'generated'),
cleaned AS (
  SELECT {carried} key, column_name, rule, target_type, max_length, {CLEANED_VALUE_SQL} AS v
  FROM cells)
"""


_CLEANED_CELLS_SQL = cleaned_cells_sql(f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nullif(posting_id, '')
                                 ORDER BY {_DATE_RULE} DESC NULLS LAST,
                                          sequence_number DESC NULLS LAST) AS rn
    FROM feed_postings) WHERE rn = 1""")

CONTRACT_BREACHES_SQL = _CLEANED_CELLS_SQL + """
SELECT key AS posting_id, column_name,
       CASE WHEN target_type = 'varchar' THEN 'too_long' ELSE 'out_of_range' END AS reason,
       v AS value
FROM cleaned
WHERE """ + BREACH_SQL

CLEANED_NULL_PROFILE_SQL = _CLEANED_CELLS_SQL + """
SELECT column_name AS Labels, count(*) FILTER (WHERE v IS NULL) AS Null_Counts,
       100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS Null_Percentages
FROM cleaned GROUP BY column_name
"""
