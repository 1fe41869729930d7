"""Repairs of a stored warehouse: repeated loads undone, missing fields filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, ID_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN
from feedloom.functions import to_calendar_date
from feedloom.operators.audit import row_digests
from feedloom.operators.history import latest_values

UNDECLARED_FIELDS = ("duplicate", "first_posting", "organization", "professional_skill_terms")


def superseded_copies(warehouse: DataFrame) -> DataFrame:
    """Rows that another row of the same posting stands for, with that row's id as ``kept_id``.

    The row with the latest date stays, then the highest sequence number, then the greatest id.
    Rows without a key are copies only if they are equal in every column but ``id``; two 64-bit
    digests of the row stand for its values. Only ids, keys and digests are shuffled, and the
    choice is an aggregation, so a key loaded very often doesn't fill one task.
    """
    forward, backward = row_digests([c for c in warehouse.columns if c != ID_COLUMN])
    same = F.when(F.col(KEY_COLUMN) != "", F.concat(F.lit("k"), F.col(KEY_COLUMN))).otherwise(
        F.expr(f"concat('d', {forward}, ' ', {backward})")
    )
    rows = warehouse.select(ID_COLUMN, KEY_COLUMN, DATE_COLUMN, SEQUENCE_COLUMN, same.alias("_same"))
    kept = rows.groupBy("_same").agg(
        F.max(F.struct(DATE_COLUMN, SEQUENCE_COLUMN, ID_COLUMN))[ID_COLUMN].alias("kept_id"), F.count("*").alias("_copies")
    )
    return (
        rows.join(kept.where("_copies > 1").drop("_copies"), "_same")
        .where(F.col(ID_COLUMN) != F.col("kept_id"))
        .select(ID_COLUMN, KEY_COLUMN, "kept_id")
    )


def with_undeclared_fields(warehouse: DataFrame, feed: DataFrame) -> DataFrame:
    """The warehouse rows with four more fields, taken from the feed's latest version of each posting.

    A field that this version leaves empty stays NULL, even if an older version has it. Rows whose
    posting the feed doesn't hold get NULLs.
    """
    readable = feed.where(F.col(CORRUPT_COLUMN).isNull() & F.col(KEY_COLUMN).isNotNull()).select(
        KEY_COLUMN, to_calendar_date(DATE_COLUMN).alias(DATE_COLUMN), SEQUENCE_COLUMN,
        "duplicate",
        to_calendar_date("first_posting").alias("first_posting"),
        F.nullif("organization", F.lit("")).alias("organization"),
        F.nullif(F.array_join("professional_skill_terms", ","), F.lit("")).alias("professional_skill_terms"),
    )
    latest = latest_values(readable, [KEY_COLUMN], [F.col(DATE_COLUMN), F.col(SEQUENCE_COLUMN)], UNDECLARED_FIELDS)
    return warehouse.join(latest, KEY_COLUMN, "left").select(*[warehouse[c] for c in warehouse.columns], *UNDECLARED_FIELDS)
