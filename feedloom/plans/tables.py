"""Access to the named input tables of a job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.contract import Contract


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_contract(spark: SparkSession, folder: str) -> Contract:
    return Contract.from_table(read_table(spark, folder, "contract_columns"))
