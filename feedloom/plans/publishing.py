"""Copies of the warehouse for readers outside."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from feedloom.contract import ID_COLUMN, KEY_COLUMN
from feedloom.operators.pseudonyms import CONTACTS, anonymize
from feedloom.plans.tables import read_table
from feedloom.session import run_folder

SECRET_VARIABLE = "FEEDLOOM_PSEUDONYM_SECRET"


def free_texts(columns: list[str]) -> list[str]:
    """The columns of running text, in which an advertiser's contact details may stand."""
    return [c for c in columns if c == "full_text" or c.endswith("_description")]


def anonymized_warehouse_copy(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Writes the warehouse with pseudonyms for contact persons, e-mails and phone numbers.

    Copies made with the same secret can be linked with each other. Without one, the environment
    variable ``FEEDLOOM_PSEUDONYM_SECRET`` is taken, else a random secret that serves this copy alone.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    warehouse = read_table(spark, folder, "warehouse_postings")
    path = f"{run_folder(spark, 'anonymized')}/warehouse"
    anonymize(warehouse, secret, free_texts(warehouse.columns)).write.parquet(path)
    return spark.read.schema(warehouse.schema).parquet(path).select(ID_COLUMN, KEY_COLUMN, *CONTACTS)
