"""Audits of the feed and the warehouse: versions, duplicates, lateness, clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, ID_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN, Contract
from feedloom.functions import to_calendar_date
from feedloom.functions.columns import quote
from feedloom.operators.rules import raw_sql, rule_sql
from feedloom.sources.listing import folder_of


def valid_feed_rows(feed: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Rows that were read into the schema and carry a key."""
    return feed.where(F.col(CORRUPT_COLUMN).isNull() & F.col(key).isNotNull())


def posting_versions(feed: DataFrame) -> DataFrame:
    """Per posting: rows delivered, distinct sequence numbers, date span and files."""
    date = to_calendar_date(DATE_COLUMN)
    return (
        valid_feed_rows(feed)
        .groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(SEQUENCE_COLUMN).alias("sequence_numbers"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count_distinct("source_path").alias("files"),
        )
    )


def row_digests(columns: list[str]) -> tuple[str, str]:
    """Two independent 64-bit digests of a row's values, NULLs and positions included.

    Spark's hash functions skip NULL arguments, so every column also contributes its
    NULL flag; the second digest starts from a constant and takes the columns in reverse order.
    """
    parts = [f"{quote(c)}, {quote(c)} IS NULL" for c in columns]
    forward = f"xxhash64({', '.join(parts)})"
    backward = f"xxhash64(1540483477, {', '.join(reversed(parts))})"
    return forward, backward


def warehouse_duplicate_keys(warehouse: DataFrame) -> DataFrame:
    """Keys loaded more than once, with their id range and whether the copies differ.

    Copies differ when their payloads (every column but ``id``, NULLs equal) do. Each
    row is reduced to two 64-bit digests before the shuffle, so only the key, the id
    and the digests move, and partial aggregation runs before the exchange. Two
    differing rows pass for equal only if both digests collide (about 2^-128).
    """
    forward, backward = row_digests([c for c in warehouse.columns if c != ID_COLUMN])
    return (
        warehouse.where(F.col(KEY_COLUMN).isNotNull())
        .select(KEY_COLUMN, ID_COLUMN, F.expr(forward).alias("_h1"), F.expr(backward).alias("_h2"))
        .groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("copies"),
            F.min(ID_COLUMN).alias("first_id"),
            F.max(ID_COLUMN).alias("last_id"),
            ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("differing"),
        )
        .where(F.col("copies") > 1)
    )


def keys_of_interest(warehouse: DataFrame, keys: DataFrame) -> DataFrame:
    """Warehouse rows of the given keys only."""
    rows = warehouse.where(F.col(KEY_COLUMN).isNotNull())
    return rows.join(keys.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_semi")


def discarded_posting_updates(feed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Keys held by the warehouse whose feed has newer versions that insert-only loads drop.

    A version is newer when its sequence number is above the warehouse's greatest one
    for the key (any non-NULL one when the warehouse has none). Equal versions are
    counted before the join, so a key that fills much of the feed brings few rows to it.
    """
    valid = valid_feed_rows(feed).groupBy(KEY_COLUMN, SEQUENCE_COLUMN).agg(F.count("*").alias("rows"))
    stored = keys_of_interest(warehouse, valid).groupBy(KEY_COLUMN).agg(
        F.max(SEQUENCE_COLUMN).alias("warehouse_sequence")
    )
    joined = valid.join(stored, KEY_COLUMN)
    newer = F.col(SEQUENCE_COLUMN).isNotNull() & (
        F.col("warehouse_sequence").isNull() | (F.col(SEQUENCE_COLUMN) > F.col("warehouse_sequence"))
    )
    return (
        joined.groupBy(KEY_COLUMN)
        .agg(
            F.first("warehouse_sequence").alias("warehouse_sequence"),
            F.max(SEQUENCE_COLUMN).alias("feed_sequence"),
            F.sum(F.when(newer, F.col("rows")).otherwise(0)).alias("newer_rows"),
        )
        .where(F.col("newer_rows") > 0)
    )


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Per month folder: rows, rows dated before the folder's month, and the worst lag."""
    folder = folder_of("source_path")
    month = F.to_date(F.concat(F.regexp_extract(folder, r"(\d{4}-\d{2})/$", 1), F.lit("-01")), "yyyy-MM-dd")
    date = to_calendar_date(DATE_COLUMN)
    lag = (F.year(month) - F.year(date)) * 12 + (F.month(month) - F.month(date))
    rows = feed.select(folder.alias("folder"), lag.alias("_lag"), (F.trunc(date, "MM") < month).alias("_late"))
    return rows.groupBy("folder").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_late")).alias("late_rows"),
        F.max(F.when(F.col("_late"), F.col("_lag"))).cast("int").alias("max_months_late"),
    )


def clipped_values_report(feed: DataFrame, contract: Contract) -> DataFrame:
    """How much the clip and item-cap rules cut, per affected column, in one scan."""
    specs = contract.with_rule("clip", "first_items")
    present = set(feed.columns)
    aggs = []
    for i, spec in enumerate(specs):
        raw = f"CAST({raw_sql(present, spec)} AS STRING)"
        out = rule_sql(spec, raw)
        aggs.append(f"count_if({raw} IS NOT NULL AND {raw} != {out}) AS c{i}")
        aggs.append(f"max(length({raw})) AS m{i}")
    wide = feed.agg(*[F.expr(a) for a in aggs])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s.name).alias("column_name"),
                    F.lit(s.rule).alias("rule"),
                    F.lit(s.rule_arg).cast("int").alias("rule_arg"),
                    F.col(f"c{i}").alias("changed_rows"),
                    F.col(f"m{i}").cast("int").alias("max_raw_chars"),
                )
                for i, s in enumerate(specs)
            ]
        )
    )
    return wide.select(stacked)


def unexpected_fields(fields: DataFrame, contract: Contract) -> DataFrame:
    """Top-level keys the contract does not declare, with the lines holding a value.

    ``fields`` has one ``(key, value)`` row per key of each line, as produced by
    :func:`feedloom.sources.feed.line_fields`.
    """
    declared = fields.sparkSession.createDataFrame([(n,) for n in contract.names], "key string")
    # The contract has one row per warehouse column: a fixed, small table.
    return (
        fields.join(F.broadcast(declared), "key", "left_anti")
        .groupBy(F.col("key").alias("field"))
        .agg(F.count("value").alias("lines"))
    )


def approx_distinct_by_folder(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL keys per folder (HyperLogLog++, relative error ``rsd``)."""
    return feed.groupBy(folder_of("source_path").alias("folder")).agg(
        F.approx_count_distinct(KEY_COLUMN, rsd).cast("double").alias("approx_postings")
    )


def website_delivery_changes(feed: DataFrame, folders_before: int = 6) -> DataFrame:
    """Distinct postings per website and folder, against the median of the folders before.

    A website has a row for every folder from its first delivery on, so one that breaks off shows
    up with 0 postings. ``change`` is in percent of ``usual``. The list of folders has one entry
    per delivered month.
    """
    rows = feed.select(folder_of("source_path").alias("folder"), F.col("source_website"), F.col(KEY_COLUMN))
    folders = rows.agg(F.sort_array(F.collect_set("folder")).alias("folders")).scalar()
    delivered = (
        rows.where(F.col("source_website") != "")
        .groupBy("source_website", "folder")
        .agg(F.count_distinct(KEY_COLUMN).alias("postings"))
        .groupBy("source_website")
        .agg(F.min("folder").alias("first"), F.map_from_entries(F.collect_list(F.struct("folder", "postings"))).alias("counts"))
    )
    monthly = delivered.withColumn("folders", folders).select(
        "source_website", "counts", F.explode(F.filter("folders", lambda folder: folder >= F.col("first"))).alias("folder")
    ).select("source_website", "folder", F.coalesce(F.try_element_at("counts", F.col("folder")), F.lit(0)).alias("postings"))
    before = Window.partitionBy("source_website").orderBy("folder").rowsBetween(-folders_before, -1)
    usual = F.percentile("postings", F.lit(0.5)).over(before)
    change = 100 * (F.col("postings") - F.col("usual")) / F.nullif(F.col("usual"), F.lit(0.0))
    return monthly.withColumn("usual", usual).withColumn("change", change)


def window_miss_reloads(appended: DataFrame, warehouse: DataFrame, start, end) -> DataFrame:
    """Appended keys the warehouse already held, with why the window missed them."""
    stored = keys_of_interest(warehouse, appended).groupBy(KEY_COLUMN).agg(
        F.max(DATE_COLUMN).alias("last_warehouse_date")
    )
    last = F.col("last_warehouse_date")
    reason = (
        F.when(last.isNull(), "no_date")
        .when(last < F.lit(start), "before_window")
        .when(last > F.lit(end), "after_window")
    )
    return appended.select(KEY_COLUMN).join(stored, KEY_COLUMN).select(
        KEY_COLUMN, last, reason.alias("reason")
    )
