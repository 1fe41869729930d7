"""Versions over time: what each posting said from which day to which."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, ID_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN, Contract
from feedloom.functions.columns import quote
from feedloom.operators.rules import apply_column_rules

# Columns whose change alone doesn't start a new period.
VERSION_COLUMNS = (ID_COLUMN, KEY_COLUMN, DATE_COLUMN, SEQUENCE_COLUMN)


def latest_values(versions: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the version that is greatest by ``order``, NULL being lowest.

    If versions tie, each column takes its greatest value among them, so neither repeated rows nor
    their order matter. This is a plain aggregation: every task first reduces its own rows, and a
    key with very many versions sends one row per task.
    """
    rank = [expression.alias(f"order{i}") for i, expression in enumerate(order)]
    return versions.groupBy(*keys).agg(
        *[F.max(F.struct(*rank, F.col(quote(c)).alias("value")))["value"].alias(c) for c in columns]
    )


def posting_periods(feed: DataFrame, contract: Contract) -> DataFrame:
    """The cleaned columns of every posting per period in which none of them changed.

    ``valid_from`` is the period's first date, ``valid_to`` the day before the next period (NULL for
    the last) and ``changed_columns`` names what differs from the period before (NULL for the first).
    Unreadable records and those without a key or a date are left out. Of several versions on one
    date, the one with the highest sequence number counts.
    """
    readable = feed.where(F.col(CORRUPT_COLUMN).isNull() & (F.col(KEY_COLUMN) != ""))
    clean = apply_column_rules(readable, contract).where(F.col(DATE_COLUMN).isNotNull())
    others = [c for c in contract.payload_names if c not in (KEY_COLUMN, DATE_COLUMN)]
    daily = latest_values(clean, [KEY_COLUMN, DATE_COLUMN], [F.col(SEQUENCE_COLUMN)], others)

    by_date = Window.partitionBy(KEY_COLUMN).orderBy(DATE_COLUMN)
    watched = sorted(c for c in others if c not in VERSION_COLUMNS)
    before = F.lag(F.struct(*[F.col(quote(c)) for c in watched])).over(by_date)
    changed = F.concat_ws(
        ",", *[F.when(~F.col(quote(c)).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in watched]
    )
    starts = (
        daily.withColumn("_before", before)
        .withColumn("changed_columns", F.when(F.col("_before").isNotNull(), changed))
        .where("changed_columns IS NULL OR changed_columns != ''")
    )
    return starts.select(
        *[F.col(quote(c)) for c in contract.payload_names],
        F.col(DATE_COLUMN).alias("valid_from"),
        F.date_sub(F.lead(DATE_COLUMN).over(by_date), 1).alias("valid_to"),
        "changed_columns",
    )
