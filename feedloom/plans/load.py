"""The load: from raw feed records to appended warehouse rows.

One plan per run: quarantine unreadable and keyless records, drop keys the warehouse
already knows, keep the latest version of each posting, apply the contract's rules,
check widths and ranges, number the survivors and append them. The checked delta is
materialized as a Parquet stage before anything is appended, so a retried or
recomputed task cannot change which rows load or which ids they get.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN, Contract
from feedloom.operators.changes import dedup_latest, new_records
from feedloom.operators.ids import assign_ids, tag_positions
from feedloom.operators.rules import apply_column_rules
from feedloom.operators.validate import VIOLATIONS, cast_to_target, tag_violations, violations_of
from feedloom.sources.warehouse import Warehouse, append_rows, ensure_table, max_id, write_stage

RESULT_COLUMNS = (KEY_COLUMN, "id", DATE_COLUMN, SEQUENCE_COLUMN)


@dataclass
class LoadResult:
    """What a load appended and how every input row was accounted for."""

    appended: DataFrame
    rejected: DataFrame
    quarantine: DataFrame
    counts: dict = field(default_factory=dict)

    def outcome_counts(self) -> dict:
        c = self.counts
        return {
            "corrupt": c.get("corrupt", 0),
            "null_key": c.get("null_key", 0),
            "known": c.get("valid", 0) - c.get("delta", 0),
            "superseded": c.get("delta", 0) - c.get("deduplicated", 0),
            "rejected": c.get("deduplicated", 0) - c.get("loaded", 0),
            "loaded": c.get("loaded", 0),
        }


def parsed_once(spark: SparkSession, feed: DataFrame, run_dir: str) -> DataFrame:
    """Store records that are parsed from text, so that a load's passes don't parse them again."""
    write_stage(feed, f"{run_dir}/parsed")
    return spark.read.schema(feed.schema).parquet(f"{run_dir}/parsed")


def usable_key(key: str = KEY_COLUMN):
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def quarantine_reason():
    return (
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("corrupt"))
        .when(~usable_key(), F.lit("null_key"))
    )


def until_first_valid(checked: DataFrame, delivery: str) -> DataFrame:
    """Of each posting the versions up to the first delivery whose version keeps the contract.

    That version loads. Those before it were rejected; later deliveries find the key known.
    """
    valid = F.when(F.size(VIOLATIONS) == 0, F.col(delivery))
    first = F.min(valid).over(Window.partitionBy(KEY_COLUMN))
    return checked.withColumn("_first", first).where(F.col("_first").isNull() | (F.col(delivery) <= F.col("_first"))).drop("_first")


def load_postings(
    spark: SparkSession,
    feed: DataFrame,
    target: Warehouse,
    contract: Contract,
    run_dir: str,
    known: DataFrame | None = None,
    origin: tuple[str, ...] = ("source_path",),
    start_id: int | None = None,
    delivery: str | None = None,
) -> LoadResult:
    """Appends the feed's new, valid postings to ``target``.

    ``feed`` holds raw records in the contract's raw schema plus ``_corrupt_record`` and
    the ``origin`` columns that locate each record. ``known`` holds the keys to skip
    (``posting_id``); by default every key of the target. What is rejected and appended
    follows from the stored stage alone, whose rows are counted after it is written.
    ``start_id`` is the greatest id already used, for a caller that tracks it (a
    sequence of loads into one warehouse); by default it is read from the table.
    ``delivery`` names a column that puts several deliveries in order. The outcome, ids included,
    is then as if each had been loaded after the other, at the cost of one load.

    Writes ``run_dir/quarantine``, ``run_dir/checked``, ``run_dir/numbered`` and, when
    a posting breaks the contract, ``run_dir/rejected``.
    """
    ensure_table(spark, target, contract)
    if known is None:
        known = target.read(spark).select(KEY_COLUMN)

    quarantine = feed.where(quarantine_reason().isNotNull()).select(
        *origin, KEY_COLUMN, CORRUPT_COLUMN, quarantine_reason().alias("reason")
    )
    write_stage(quarantine, f"{run_dir}/quarantine")
    reason = quarantine_reason()
    counts = feed.agg(
        F.count(F.lit(1)).alias("feed"),
        F.count_if(reason == "corrupt").alias("corrupt"),
        F.count_if(reason == "null_key").alias("null_key"),
    ).first().asDict()
    counts["valid"] = counts["feed"] - counts["corrupt"] - counts["null_key"]

    valid = feed.where(F.col(CORRUPT_COLUMN).isNull() & usable_key())
    delta = new_records(valid, known, null_keys=False)
    within = [delivery] if delivery else []
    checked = tag_violations(apply_column_rules(dedup_latest(delta, within=within), contract, keep=tuple(within)), contract)
    if delivery:
        checked = until_first_valid(checked, delivery)
    write_stage(checked, f"{run_dir}/checked")

    stage = spark.read.parquet(f"{run_dir}/checked")
    written = stage.agg(
        F.count(F.lit(1)).alias("deduplicated"), F.count_if(F.size(VIOLATIONS) == 0).alias("loaded")
    ).first()
    counts.update(written.asDict())
    # Every key of the delta keeps one version, so the stored keys tell which feed rows were new.
    versions = valid.select(KEY_COLUMN, *within).join(stage.select(KEY_COLUMN, *within), [KEY_COLUMN, *within], "left_semi")
    counts["delta"] = versions.count() if counts["deduplicated"] else 0
    rejects = violations_of(stage.where(F.size(VIOLATIONS) > 0))
    if counts["deduplicated"] > counts["loaded"]:
        write_stage(rejects, f"{run_dir}/rejected")
        rejected = spark.read.parquet(f"{run_dir}/rejected")
    else:
        rejected = spark.createDataFrame([], rejects.schema)

    start = max_id(spark, target) if start_id is None else start_id
    if counts["loaded"]:
        good = stage.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
        order = [*within, F.col(DATE_COLUMN).asc_nulls_first(), F.col(KEY_COLUMN).asc_nulls_first()]
        # Partition and position tags are only stable once written: adaptive execution
        # may split or coalesce the sorted partitions differently in each plan that
        # recomputes them.
        write_stage(tag_positions(good, order), f"{run_dir}/numbered")
        numbered = spark.read.parquet(f"{run_dir}/numbered")
        append_rows(spark, cast_to_target(assign_ids(numbered, start), contract), target)
    return LoadResult(
        # Ids are dense, so this run's rows are exactly those between the two bounds,
        # however much is appended later.
        appended=target.read_appended(spark).where(
            (F.col("id") > F.lit(start)) & (F.col("id") <= F.lit(start + counts["loaded"]))
        ),
        rejected=rejected,
        quarantine=spark.read.parquet(f"{run_dir}/quarantine"),
        counts=counts,
    )


def appended_rows(result: LoadResult) -> DataFrame:
    """The short report of a load: ``posting_id, id, date, sequence_number``."""
    return result.appended.select(*RESULT_COLUMNS)
