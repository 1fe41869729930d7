"""NULL profiles: how complete each column is, in one scan of the data.

A value counts as missing only when it is NULL: ``''``, blank text, empty lists and
structs whose fields are NULL are present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import KEY_COLUMN
from feedloom.functions.columns import quote, sql_string

ROWS = "__profile_rows__"


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row with each column's NULL count, named as the column itself."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.expr(f"count_if({quote(c)} IS NULL) AS {quote(c)}") for c in cols])


def null_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """``group_by..., Labels, rows, Null_Counts, Null_Percentages``, one row per column.

    One aggregation computes every count (per group when ``group_by`` is given, with
    partial aggregation before the shuffle), then the wide row is unpivoted.
    ``Null_Percentages`` is ``100 * Null_Counts / rows`` unrounded, and NULL when a
    group has no rows.
    """
    cols = [c for c in (columns if columns is not None else df.columns) if c not in group_by]
    aliases = {c: f"__n{i}" for i, c in enumerate(cols)}
    aggs = [F.count("*").alias(ROWS)] + [
        F.expr(f"count_if({quote(c)} IS NULL) AS {aliases[c]}") for c in cols
    ]
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    pairs = ", ".join(
        f"named_struct('Labels', {sql_string(c)}, 'Null_Counts', {aliases[c]})" for c in cols
    )
    long = wide.selectExpr(
        *[quote(g) for g in group_by], f"{ROWS} AS rows", f"inline(array({pairs}))"
    )
    return long.select(
        *group_by,
        "Labels",
        "rows",
        "Null_Counts",
        (F.try_divide(F.col("Null_Counts"), F.col("rows")) * F.lit(100.0)).alias("Null_Percentages"),
    )


def unpivot_metrics(wide: DataFrame, name: str = "Labels", value: str = "Null_Counts") -> DataFrame:
    """Turns a one-row table of metrics into one ``(name, value)`` row per column."""
    return wide.unpivot([], wide.columns, name, value)


def null_percentages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``Labels, Null_Percentages``: the share of NULLs per column, in percent."""
    return null_profile(df, columns).select("Labels", "Null_Percentages")


def rank_null_columns(profile: DataFrame, by: str = "Null_Counts") -> DataFrame:
    """The profile ordered by ``by`` descending, then by label."""
    return profile.orderBy(F.col(by).desc_nulls_last(), F.col("Labels"))


def top_null_columns(profile: DataFrame, by: str = "Null_Percentages", n: int = 20) -> DataFrame:
    """The ``n`` columns with most NULLs by ``by``, with ``rank`` from 1."""
    top = rank_null_columns(profile, by).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(by).desc_nulls_last(), F.col("Labels")))
    return top.select(rank.cast("int").alias("rank"), *profile.columns)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def stage_counts(feed: DataFrame, history: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """``stage, rows`` for the stages of a change check, with one scan of each table.

    ``feed`` and ``history`` count rows. ``delta`` counts feed rows whose key is NULL or not in the
    history, ``deduplicated`` their distinct keys, NULL being one. Both tables are first reduced to
    one row per key, so a hot key costs no more than others.
    """
    per_key = lambda df, name: df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias(name))
    keys = per_key(feed, "feed").join(per_key(history, "history"), "key", "full")
    new = F.col("feed").isNotNull() & F.col("history").isNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    wide = keys.agg(
        total(F.col("feed")).alias("feed"), total(F.col("history")).alias("history"),
        total(F.when(new, F.col("feed"))).alias("delta"), F.count_if(new).alias("deduplicated"),
    )
    return unpivot_metrics(wide, "stage", "rows")
