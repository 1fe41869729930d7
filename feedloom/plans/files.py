"""File-selection jobs over the object listing, the run window and the table definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import lookback_window_columns
from feedloom.plans.tables import read_contract, read_table
from feedloom.session import run_folder
from feedloom.sources import listing as files
from feedloom.sources.warehouse import Warehouse, ensure_table


def recent_month_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The six most recent month folders of the listing, newest ranked 1."""
    return files.recent_partitions(read_table(spark, folder, "feed_files"), 6)


def first_files_per_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The first two feed files of every folder, in listing order, decoys ignored."""
    return files.partition_files(read_table(spark, folder, "feed_files"), limit=2)


def select_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run's files: two per folder from the six most recent folders."""
    return files.select_feed_files(read_table(spark, folder, "feed_files"), 6, 2)


def unseen_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Selected files that no earlier run has fetched."""
    selected = files.select_feed_files(read_table(spark, folder, "feed_files"), 6, 2)
    return files.unseen_files(selected, read_table(spark, folder, "load_ledger"))


def lookback_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """History windows (180 and 30 days) for every date a listed file was written."""
    dates = read_table(spark, folder, "feed_files").select(
        F.to_date("modified_at").alias("as_of")
    ).distinct()
    start_180, end = lookback_window_columns(F.col("as_of"), 180)
    start_30, _ = lookback_window_columns(F.col("as_of"), 30)
    return dates.select(
        "as_of", end.alias("end_date"), start_180.alias("start_180"), start_30.alias("start_30")
    )


def ensure_warehouse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declares the warehouse table from the contract, creating it only when absent.

    Returns the declaration, one row per column in position order.
    """
    contract = read_contract(spark, folder)
    target = Warehouse(path=f"{run_folder(spark, 'table')}/warehouse")
    ensure_table(spark, target, contract)
    ensure_table(spark, target, contract)  # a second call finds the table and leaves it
    return spark.createDataFrame(
        contract.describe_rows(),
        "column_name string, position int, spark_type string, max_length int, nullable boolean",
    )


# Reference SQL (DuckDB dialect, input tables as views under their names): the same
# results stated independently, used by the tests.

RECENT_MONTH_FOLDERS_SQL = """
SELECT folder, CAST(folder_rank AS INTEGER) AS folder_rank
FROM (SELECT folder, row_number() OVER (ORDER BY folder DESC) AS folder_rank
      FROM (SELECT DISTINCT folder FROM feed_files))
WHERE folder_rank <= 6
"""

FIRST_FILES_PER_FOLDER_SQL = """
SELECT folder, path, length, CAST(file_rank AS INTEGER) AS file_rank
FROM (SELECT folder, path, length,
             row_number() OVER (PARTITION BY folder ORDER BY path) AS file_rank
      FROM feed_files WHERE ends_with(path, '.jsonl.gz'))
WHERE file_rank <= 2
"""

SELECTED_FEED_FILES_SQL = """
SELECT folder, path, length
FROM (SELECT folder, path, length,
             row_number() OVER (PARTITION BY folder ORDER BY path) AS file_rank
      FROM feed_files WHERE ends_with(path, '.jsonl.gz'))
WHERE file_rank <= 2
  AND folder IN (SELECT DISTINCT folder FROM feed_files ORDER BY folder DESC LIMIT 6)
"""

UNSEEN_FEED_FILES_SQL = f"""
SELECT * FROM ({SELECTED_FEED_FILES_SQL})
WHERE path NOT IN (SELECT path FROM load_ledger)
"""

LOOKBACK_BOUNDS_SQL = """
SELECT as_of, end_date,
       CAST(date_trunc('month', end_date - 180) AS DATE) AS start_180,
       CAST(date_trunc('month', end_date - 30) AS DATE) AS start_30
FROM (SELECT as_of, CAST(date_trunc('month', as_of) AS DATE) - 1 AS end_date
      FROM (SELECT DISTINCT CAST(modified_at AS DATE) AS as_of FROM feed_files))
"""

WAREHOUSE_TABLE_DECLARATION_SQL = """
SELECT column_name, position,
       CASE WHEN target_type IN ('varchar', 'text') THEN 'string' ELSE target_type END AS spark_type,
       CASE WHEN target_type = 'varchar' THEN max_length END AS max_length,
       nullable
FROM contract_columns
"""
