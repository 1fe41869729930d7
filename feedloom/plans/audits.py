"""Audit jobs over the feed, the warehouse and a scheduled run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import lookback_window
from feedloom.operators import audit
from feedloom.operators.profile import stage_counts
from feedloom.plans.runs import RUN_DATE, SCHEDULED_LOAD_SQL, feed_of_selection, run_warehouse, scheduled_load
from feedloom.plans.tables import read_contract, read_table
from feedloom.session import run_folder
from feedloom.sources import listing as files


def warehouse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Postings the warehouse holds more than once, and whether the copies differ."""
    return audit.warehouse_duplicate_keys(read_table(spark, folder, "warehouse_postings"))


def discarded_posting_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Known postings whose newer feed versions insert-only loads drop."""
    feed = read_table(spark, folder, "feed_postings")
    return audit.discarded_posting_updates(feed, read_table(spark, folder, "warehouse_postings"))


def posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """How often, over which dates and in how many files each posting was delivered."""
    return audit.posting_versions(read_table(spark, folder, "feed_postings"))


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per month folder, the records dated before the folder's month."""
    return audit.late_feed_rows(read_table(spark, folder, "feed_postings"))


def clipped_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much the clip and item-cap rules cut from the raw feed, per column."""
    return audit.clipped_values_report(read_table(spark, folder, "feed_postings"), read_contract(spark, folder))


def approx_distinct_postings_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per month folder (HyperLogLog++, 1% relative error)."""
    return audit.approx_distinct_by_folder(read_table(spark, folder, "feed_postings"))


def website_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per website and month folder against its usual number, to notice sites that break off."""
    return audit.website_delivery_changes(read_table(spark, folder, "feed_postings"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the scheduled run's stages: feed, history, delta and deduplicated keys.

    Counts include repeated and corrupt records; the NULL key counts as one key.
    """
    selected = files.select_feed_files(read_table(spark, folder, "feed_files"), 6, 2)
    feed = feed_of_selection(read_table(spark, folder, "feed_postings"), selected)
    start, end = lookback_window(RUN_DATE, 180)
    history = read_table(spark, folder, "warehouse_postings").where(
        F.col("date").between(F.lit(start), F.lit(end))
    )
    return stage_counts(feed, history)


def feed_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where every feed row of a scheduled run went: one count per outcome."""
    run_dir = run_folder(spark, "reconcile")
    target = run_warehouse(folder, run_dir)
    result = scheduled_load(
        spark,
        read_table(spark, folder, "feed_files"),
        read_table(spark, folder, "feed_postings"),
        target,
        read_contract(spark, folder),
        run_dir,
    )
    rows = [(k, int(v)) for k, v in result.outcome_counts().items()]
    return spark.createDataFrame(rows, "outcome string, rows bigint")


def window_miss_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Postings the scheduled run appends again because their stored date is outside the window."""
    run_dir = run_folder(spark, "reloads")
    snapshot = read_table(spark, folder, "warehouse_postings")
    target = run_warehouse(folder, run_dir)
    result = scheduled_load(
        spark,
        read_table(spark, folder, "feed_files"),
        read_table(spark, folder, "feed_postings"),
        target,
        read_contract(spark, folder),
        run_dir,
    )
    start, end = lookback_window(RUN_DATE, 180)
    return audit.window_miss_reloads(result.appended, snapshot, start, end)


def load_ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose loaded rows and ledger entry disagree, as a failed run leaves them."""
    stored = read_table(spark, folder, "warehouse_postings").select(F.col("id").alias("warehouse_id"), F.lit(True).alias("stored"))
    logged = read_table(spark, folder, "load_log").select(F.col("source_path").alias("path"), "warehouse_id").distinct()
    rows = logged.join(stored, "warehouse_id", "left").groupBy("path").agg(
        F.count("stored").alias("loaded_rows"), F.count_if(F.col("stored").isNull()).alias("lost_rows")
    )
    ledger = read_table(spark, folder, "load_ledger").select("path", F.lit(True).alias("in_ledger")).distinct()
    listed = read_table(spark, folder, "feed_files").select("path", F.lit(True).alias("listed")).distinct()
    loaded, lost = F.col("loaded_rows"), F.col("lost_rows")
    gap = (
        F.when(F.col("in_ledger").isNull(), F.when(loaded > 0, "not_in_ledger"))
        .when(loaded == 0, "not_loaded")
        .when(lost > 0, "partly_loaded")
    )
    return (
        rows.join(ledger, "path", "full")
        .fillna(0, ["loaded_rows", "lost_rows"])
        .withColumn("gap", gap)
        .where("gap IS NOT NULL")
        .join(listed, "path", "left")
        .select("path", "gap", "loaded_rows", "lost_rows", F.coalesce("listed", F.lit(False)).alias("listed"))
    )


# Reference SQL (DuckDB dialect, input tables as views under their names).

_DATE_TEXT = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*$"
DATE_RULE_SQL = (
    "CASE WHEN regexp_matches({x}, '" + _DATE_TEXT + "') THEN CAST(try_strptime("
    "regexp_extract({x}, '" + _DATE_TEXT + "', 1) || '-' || "
    "coalesce(nullif(regexp_extract({x}, '" + _DATE_TEXT + "', 2), ''), '1') || '-' || "
    "coalesce(nullif(regexp_extract({x}, '" + _DATE_TEXT + "', 3), ''), '1'), '%Y-%m-%d') AS DATE) END"
)

POSTING_VERSIONS_SQL = f"""
SELECT posting_id, count(*) AS rows, count(DISTINCT sequence_number) AS sequence_numbers,
       min(d) AS first_date, max(d) AS last_date, count(DISTINCT source_path) AS files
FROM (SELECT *, {DATE_RULE_SQL.replace("{x}", "date")} AS d FROM feed_postings
      WHERE _corrupt_record IS NULL AND posting_id IS NOT NULL)
GROUP BY posting_id
"""

LATE_FEED_ROWS_SQL = rf"""
WITH f AS (
  SELECT regexp_extract(source_path, '^(.*/)[^/]*$', 1) AS folder,
         {DATE_RULE_SQL.replace("{x}", "date")} AS d
  FROM feed_postings),
g AS (
  SELECT folder, d,
         CAST(try_strptime(regexp_extract(folder, '(\d{{4}}-\d{{2}})/$', 1) || '-01', '%Y-%m-%d') AS DATE) AS m
  FROM f)
SELECT folder, count(*) AS rows, count(*) FILTER (WHERE d < m) AS late_rows,
       CAST(max(CASE WHEN d < m THEN (year(m) - year(d)) * 12 + month(m) - month(d) END) AS INTEGER)
         AS max_months_late
FROM g GROUP BY folder
"""

DISCARDED_POSTING_UPDATES_SQL = """
WITH w AS (SELECT posting_id, max(sequence_number) AS ws FROM warehouse_postings
           WHERE posting_id IS NOT NULL GROUP BY posting_id),
f AS (SELECT posting_id, sequence_number FROM feed_postings
      WHERE _corrupt_record IS NULL AND posting_id IS NOT NULL)
SELECT f.posting_id, any_value(w.ws) AS warehouse_sequence, max(f.sequence_number) AS feed_sequence,
       count(*) FILTER (WHERE f.sequence_number IS NOT NULL
                          AND (w.ws IS NULL OR f.sequence_number > w.ws)) AS newer_rows
FROM f JOIN w USING (posting_id)
GROUP BY f.posting_id
HAVING newer_rows > 0
"""

WAREHOUSE_DUPLICATE_KEYS_SQL = """
SELECT posting_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT to_json(struct_pack(*COLUMNS(* EXCLUDE (id))))) > 1 AS differing
FROM warehouse_postings WHERE posting_id IS NOT NULL
GROUP BY posting_id HAVING count(*) > 1
"""

STAGE_ROW_COUNTS_SQL = """
WITH feed AS (
  SELECT * FROM feed_postings WHERE source_path IN (
    SELECT path FROM (
      SELECT folder, path, row_number() OVER (PARTITION BY folder ORDER BY path) AS file_rank
      FROM feed_files WHERE ends_with(path, '.jsonl.gz'))
    WHERE file_rank <= 2
      AND folder IN (SELECT DISTINCT folder FROM feed_files ORDER BY folder DESC LIMIT 6))),
hist AS (SELECT * FROM warehouse_postings WHERE date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'),
delta AS (SELECT * FROM feed WHERE posting_id IS NULL OR posting_id NOT IN (
  SELECT posting_id FROM hist WHERE posting_id IS NOT NULL))
SELECT 'feed' AS stage, count(*) AS rows FROM feed
UNION ALL SELECT 'history', count(*) FROM hist
UNION ALL SELECT 'delta', count(*) FROM delta
UNION ALL SELECT 'deduplicated',
  count(DISTINCT posting_id) + coalesce(max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END), 0) FROM delta
"""

WINDOW_MISS_RELOADS_SQL = f"""
WITH appended AS ({SCHEDULED_LOAD_SQL}),
stored AS (SELECT posting_id, max(date) AS last_date FROM warehouse_postings
           WHERE posting_id IS NOT NULL GROUP BY posting_id)
SELECT a.posting_id, s.last_date AS last_warehouse_date,
       CASE WHEN s.last_date IS NULL THEN 'no_date'
            WHEN s.last_date < DATE '2024-07-01' THEN 'before_window'
            WHEN s.last_date > DATE '2024-12-31' THEN 'after_window' END AS reason
FROM appended a JOIN stored s USING (posting_id)
"""

CLIPPED_VALUES_SQL = """
WITH rules AS (SELECT column_name, rule, rule_arg, max_length FROM contract_columns
               WHERE rule IN ('clip', 'first_items')),
raw AS (SELECT r.column_name, r.rule, r.rule_arg, r.max_length,
               json_extract_string(to_json(f), '$.' || r.column_name) AS raw
        FROM feed_postings f, rules r)
SELECT column_name, rule, rule_arg,
       count(*) FILTER (WHERE raw IS NOT NULL AND raw <> CASE
         WHEN rule = 'clip' THEN substring(raw, 1, coalesce(rule_arg, max_length, length(raw)))
         WHEN rule_arg IS NULL THEN raw
         ELSE array_to_string(list_slice(string_split(raw, ','), 1, rule_arg), ',') END) AS changed_rows,
       CAST(max(length(raw)) AS INTEGER) AS max_raw_chars
FROM raw GROUP BY column_name, rule, rule_arg
"""

LOAD_LEDGER_GAPS_SQL = """
WITH counted AS (
  SELECT p.path, EXISTS (SELECT 1 FROM load_ledger l WHERE l.path = p.path) AS known,
    (SELECT count(DISTINCT warehouse_id) FROM load_log g WHERE g.source_path = p.path
       AND warehouse_id IN (SELECT id FROM warehouse_postings)) AS loaded_rows,
    (SELECT count(DISTINCT warehouse_id) FROM load_log g WHERE g.source_path = p.path
       AND warehouse_id NOT IN (SELECT id FROM warehouse_postings)) AS lost_rows
  FROM (SELECT path FROM load_ledger UNION SELECT source_path FROM load_log) p
)
SELECT path, CASE WHEN NOT known THEN 'not_in_ledger' WHEN loaded_rows = 0 THEN 'not_loaded' ELSE 'partly_loaded' END AS gap,
  loaded_rows, lost_rows, path IN (SELECT path FROM feed_files) AS listed
FROM counted WHERE CASE WHEN known THEN loaded_rows = 0 OR lost_rows > 0 ELSE loaded_rows > 0 END
"""

WEBSITE_DELIVERIES_SQL = """
WITH rows AS (
  SELECT regexp_extract(source_path, '^(.*/)', 1) AS folder, nullif(source_website, '') AS source_website, posting_id
  FROM feed_postings),
sites AS (SELECT source_website, min(folder) AS first FROM rows WHERE source_website IS NOT NULL GROUP BY 1),
monthly AS (
  SELECT s.source_website, f.folder, (SELECT count(DISTINCT posting_id) FROM rows r
    WHERE r.source_website = s.source_website AND r.folder = f.folder) AS postings
  FROM sites s JOIN (SELECT DISTINCT folder FROM rows) f ON f.folder >= s.first),
compared AS (
  SELECT *, median(postings) OVER (
    PARTITION BY source_website ORDER BY folder ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS usual
  FROM monthly)
SELECT source_website, folder, postings, usual, 100.0 * (postings - usual) / nullif(usual, 0) AS change FROM compared
"""
