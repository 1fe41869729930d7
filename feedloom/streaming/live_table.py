"""A table with the latest version of every posting, kept up to date as files arrive.

Loads into the warehouse only add postings. Here a newer version replaces the stored one. Stored
rows are not rewritten for it: each micro-batch appends its valid versions to a log beside the
read-only warehouse, and reading the table picks the latest version of each key from both. So a
batch costs as much as its own lines, however large the table is. :func:`publish` writes the
merged rows out, as the base of a fresh log.

Every micro-batch writes to a folder of its own. One that is retried after a failure replaces its
folder, and files that are read again only add versions that change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from feedloom.contract import CORRUPT_COLUMN, DATE_COLUMN, KEY_COLUMN, SEQUENCE_COLUMN, Contract
from feedloom.operators.changes import latest_first
from feedloom.operators.rules import apply_column_rules
from feedloom.operators.validate import VIOLATIONS, cast_to_target, tag_violations, violations_of
from feedloom.plans.load import parsed_once, quarantine_reason, usable_key
from feedloom.sources.feed import parse_lines
from feedloom.sources.warehouse import align_to, write_stage
from feedloom.streaming.ingest import line_stream

ORIGIN = "origin"


def accept_versions(session: SparkSession, lines: DataFrame, contract: Contract, log: str, run_dir: str, batch_id: int) -> None:
    """Adds the valid versions among raw lines to the log, one per key.

    Corrupt lines and lines without a key go to ``run_dir/quarantine`` with path and line number,
    versions that break the contract to ``run_dir/rejected`` with column and reason. An older
    valid version then stands in for a rejected one.
    """
    parsed = parsed_once(session, parse_lines(lines, contract), run_dir)
    write_stage(
        parsed.where(quarantine_reason().isNotNull()).select("path", "line_number", CORRUPT_COLUMN, quarantine_reason().alias("reason")),
        f"{run_dir}/quarantine",
    )
    valid = parsed.where(F.col(CORRUPT_COLUMN).isNull() & usable_key())
    write_stage(tag_violations(apply_column_rules(valid, contract), contract), f"{run_dir}/checked")
    checked = session.read.parquet(f"{run_dir}/checked")
    write_stage(violations_of(checked.where(F.size(VIOLATIONS) > 0)), f"{run_dir}/rejected")
    good = cast_to_target(checked.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS), contract)
    write_stage(_latest(good, []), f"{log}/batch={batch_id}")


def _latest(versions: DataFrame, ties: list) -> DataFrame:
    """The latest version of each key; Spark keeps one row per key and task before the shuffle."""
    order = [*latest_first(F.col(DATE_COLUMN), F.col(SEQUENCE_COLUMN)), *ties]
    rank = F.row_number().over(Window.partitionBy(KEY_COLUMN).orderBy(*order))
    return versions.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def stream_live_table(
    spark: SparkSession,
    landing: str,
    contract: Contract,
    log: str,
    checkpoint: str,
    work_dir: str,
    files_per_trigger: int = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the stream over ``landing``; without an interval it stops once it has caught up.

    The checkpoint records which files are done, so a restart processes the new ones only.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("path", "line_number", "line")
        accept_versions(batch.sparkSession, lines, contract, log, f"{work_dir}/{batch_id}", batch_id)

    writer = line_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_live_table(spark: SparkSession, stored: DataFrame, contract: Contract, log: str) -> DataFrame:
    """The table as of now: the contract's payload columns and ``origin`` (warehouse or incoming).

    Rows without a key are left out. A stored version stays if an incoming one is not later.
    """
    schema = T.StructType([f for f in stored.schema.fields if f.name in set(contract.payload_names)])
    versions = stored.select(*[F.col(f"`{f.name}`") for f in schema.fields], F.lit("warehouse").alias(ORIGIN))
    try:
        added = spark.read.parquet(log)
    except AnalysisException:  # no file has arrived yet
        added = None
    if added is not None:
        versions = versions.unionByName(align_to(added, schema).withColumn(ORIGIN, F.lit("incoming")))
    return _latest(versions.where(usable_key()), [F.col(ORIGIN).desc()])


def publish(table: DataFrame, path: str) -> DataFrame:
    """Writes the merged table to a new folder and returns it from there."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
