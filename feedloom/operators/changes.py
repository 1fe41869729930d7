"""Change detection: which feed records are new, and which version of each to keep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import DATE_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN
from feedloom.functions import lookback_window, to_calendar_date
from feedloom.functions.columns import quote


def filter_date_window(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose ``col`` lies in ``[start, end]``; NULL dates never do."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def new_records(
    feed: DataFrame,
    known: DataFrame,
    key: str = KEY_COLUMN,
    null_keys: bool = True,
) -> DataFrame:
    """Feed rows whose key is not among ``known``'s keys (exact match).

    Rows with a NULL key always survive, even when ``known`` holds NULL keys, and
    duplicates survive as well. NULL-key rows bypass the shuffle of the anti join, so a
    large NULL group cannot pile up in one task.

    A left anti join can only broadcast its right side, which here is the large one. So
    the known keys are first reduced to those that the feed holds, by a semi join whose
    strategy is left to Spark: it broadcasts the feed's keys when they are small.
    ``null_keys=False`` tells that the feed holds no NULL key, which saves the scan that
    carries them past the join.
    """
    keys = known.select(F.col(key).alias(key)).where(F.col(key).isNotNull())
    with_key = feed.where(F.col(key).isNotNull())
    keys = keys.join(with_key.select(key).distinct(), key, "left_semi")
    kept = with_key.join(keys, key, "left_anti")
    if not null_keys:
        return kept.select(*feed.columns)
    without_key = feed.where(F.col(key).isNull())
    return kept.unionByName(without_key).select(*feed.columns)


def latest_first(date: Column, sequence: Column) -> list[Column]:
    """Version order: latest date, then highest sequence number, NULLs last."""
    return [date.desc_nulls_last(), sequence.desc_nulls_last()]


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str | Column] = (KEY_COLUMN,),
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key; NULL keys form one group.

    Without ``order_by`` any row survives. With it, the first row in that order does,
    and a hash of the row's other columns breaks remaining ties so that a recomputed task picks
    the same survivor. The plan limits each key to one row per task before the
    shuffle, so a very hot key costs one row per task, not one task.
    """
    if order_by is None:
        return df.dropDuplicates([str(k) for k in keys])
    named = {k for k in keys if isinstance(k, str)}
    tiebreak = F.expr("xxhash64(" + ", ".join(quote(c) for c in df.columns if c not in named) + ")")
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, tiebreak.desc())
    )
    return df.withColumn("_version_rank", rank).where("_version_rank = 1").drop(
        "_version_rank"
    )


def dedup_latest(df: DataFrame, key: str = KEY_COLUMN, within: Sequence[str] = ()) -> DataFrame:
    """Keeps the latest version of each raw posting by the date rule and sequence number.

    With ``within``, one version stays for each value of those columns.

    An empty key joins the NULL group, since the blank rule turns it into NULL.
    """
    return dedup_by_key(
        df,
        (F.nullif(F.col(key), F.lit("")), *within),
        latest_first(to_calendar_date(DATE_COLUMN), F.col(SEQUENCE_COLUMN)),
    )


def sort_by_date(df: DataFrame, col: str = DATE_COLUMN, key: str | None = KEY_COLUMN) -> DataFrame:
    """Global ascending sort on ``col`` with NULLs first; ``key`` orders ties."""
    order = [F.col(col).asc_nulls_first()]
    if key is not None and key in df.columns:
        order.append(F.col(key).asc_nulls_first())
    return df.orderBy(*order)


def extract_changes(
    feed: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    lookback_days: int | None = 180,
    key: str = KEY_COLUMN,
) -> DataFrame:
    """Feed rows whose key is absent from the history dated inside the lookback window.

    ``history`` needs ``key`` and ``date``. With ``lookback_days=None`` all of the
    history counts. The feed itself is never date-filtered, so a late posting is
    still found.
    """
    if lookback_days is not None:
        start, end = lookback_window(as_of, lookback_days)
        history = filter_date_window(history, DATE_COLUMN, start, end)
    return new_records(feed, history, key)
