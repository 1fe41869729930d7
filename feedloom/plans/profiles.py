"""Completeness reports over the read feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.profile import null_counts, null_profile, rank_null_columns, top_null_columns as top
from feedloom.plans.runs import feed_of_selection
from feedloom.plans.tables import read_table
from feedloom.sources import listing as files


def feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as read, without the bookkeeping ``source_path`` column."""
    return read_table(spark, folder, "feed_postings").drop("source_path")


def null_counts_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the NULL count of every feed column."""
    return null_counts(feed_columns(spark, folder))


def null_counts_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """``Labels, Null_Counts``: one row per feed column."""
    return null_profile(feed_columns(spark, folder)).select("Labels", "Null_Counts")


def null_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """``Labels, Null_Percentages``: the share of NULLs per feed column."""
    return null_profile(feed_columns(spark, folder)).select("Labels", "Null_Percentages")


def top_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty feed columns with the highest share of NULLs, ranked from 1."""
    profile = null_profile(feed_columns(spark, folder)).select("Labels", "Null_Percentages")
    return top(profile, "Null_Percentages", 20)


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's profile of its one file: counts and percentages, most NULLs first.

    Also prints the twenty columns with most NULLs by count and by percentage.
    """
    listing = read_table(spark, folder, "feed_files")
    selected = files.select_feed_files(listing, 1, 1)
    feed = feed_of_selection(read_table(spark, folder, "feed_postings"), selected).drop("source_path")
    profile = null_profile(feed).select("Labels", "Null_Counts", "Null_Percentages")
    ranked = rank_null_columns(profile, "Null_Counts")
    ranked.show(20, truncate=False)
    rank_null_columns(profile, "Null_Percentages").show(20, truncate=False)
    return ranked


def null_percentages_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share of every feed column within each month folder's records."""
    feed = read_table(spark, folder, "feed_postings")
    with_folder = feed.withColumn("folder", files.folder_of("source_path")).drop("source_path")
    return null_profile(with_folder, group_by=("folder",)).select(
        "folder", "Labels", "rows", "Null_Counts", "Null_Percentages"
    )


# Reference SQL (DuckDB dialect, input tables as views under their names).

FEED_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (source_path))) FROM feed_postings)
ON COLUMNS(*) INTO NAME Labels VALUE Null_Counts
"""

FEED_NULL_PERCENTAGES_SQL = f"""
SELECT Labels, 100.0 * Null_Counts / NULLIF((SELECT count(*) FROM feed_postings), 0) AS Null_Percentages
FROM ({FEED_NULL_COUNTS_SQL})
"""

TOP_NULL_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Null_Percentages DESC, Labels) AS INTEGER) AS rank,
       Labels, Null_Percentages
FROM ({FEED_NULL_PERCENTAGES_SQL})
ORDER BY rank LIMIT 20
"""

NOTEBOOK_FILE_NULL_PROFILE_SQL = """
WITH picked AS (
  SELECT * FROM feed_postings
  WHERE source_path = (SELECT min(path) FROM feed_files
                       WHERE ends_with(path, '.jsonl.gz')
                         AND folder = (SELECT max(folder) FROM feed_files))),
counts AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (source_path))) FROM picked)
  ON COLUMNS(*) INTO NAME Labels VALUE Null_Counts)
SELECT Labels, Null_Counts,
       100.0 * Null_Counts / NULLIF((SELECT count(*) FROM picked), 0) AS Null_Percentages
FROM counts
"""

NULL_PERCENTAGES_BY_FOLDER_SQL = """
WITH f AS (SELECT regexp_extract(source_path, '^(.*/)[^/]*$', 1) AS folder, * EXCLUDE (source_path)
           FROM feed_postings),
counts AS (
  UNPIVOT (SELECT folder, count(*) AS rows, count(*) - count(COLUMNS(* EXCLUDE (folder))) FROM f GROUP BY folder)
  ON COLUMNS(* EXCLUDE (folder, rows)) INTO NAME Labels VALUE Null_Counts)
SELECT folder, Labels, rows, Null_Counts, 100.0 * Null_Counts / rows AS Null_Percentages FROM counts
"""

FEED_NULL_COUNTS_WIDE_SQL = """
SELECT count(*) - count(COLUMNS(* EXCLUDE (source_path))) FROM feed_postings
"""
