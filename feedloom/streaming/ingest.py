"""Streaming ingest of the incoming drop.

The drop lands as files of line records ``(path, line_number, arrived_at, line)``:
one record per line of a delivered JSON-lines file. A file stream over the landing
folder takes at most ``files_per_trigger`` new files per micro-batch (by default all that
are there) and records in its checkpoint which files it has processed, so a restart
continues with the files that arrived since. The files of a micro-batch load together, with
the result of loading one after the other in the order of their arrival.

There is no event-time watermark: a late posting loads whatever its date. Instead of
streaming state for seen keys, which would grow without bound, each micro-batch
anti-joins against the warehouse itself, so the warehouse keys are the state. A
micro-batch that is retried after a failure finds its own earlier appends there and
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedloom.contract import CORRUPT_COLUMN, ID_COLUMN, Contract
from feedloom.functions.columns import quote, sql_string
from feedloom.plans.load import RESULT_COLUMNS, load_postings, parsed_once
from feedloom.sources.feed import parse_lines, plain_path
from feedloom.sources.keys import KeyTable
from feedloom.sources.warehouse import Warehouse, ensure_table

DELIVERY = "_delivery"
LINE_SCHEMA = "path string, line_number bigint, arrived_at timestamp, line string"


def _file_stream(spark: SparkSession, files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of line records, oldest files first."""
    return _file_stream(spark, files_per_trigger).schema(LINE_SCHEMA).parquet(landing)


def raw_line_stream(spark: SparkSession, drop: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of delivered JSON-lines files (gzipped or not) as a stream of lines.

    Each line carries its file as ``path`` and the time of the file's last change as
    ``arrived_at``; the text source gives no line numbers.
    """
    return (
        _file_stream(spark, files_per_trigger)
        .text(drop)
        .select(
            plain_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    )


def stream_feed_ingest(
    spark: SparkSession,
    landing: str,
    target: Warehouse,
    contract: Contract,
    checkpoint: str,
    work_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    raw_files: bool = False,
    keys: KeyTable | None = None,
) -> StreamingQuery:
    """Starts the ingest; each micro-batch parses, quarantines, checks and appends.

    With ``available_now`` the query processes every file present and stops; with
    ``processing_time`` (for example ``"3 hours"``) it keeps running on that interval.
    Each micro-batch writes its quarantine, checked stage and rejects below
    ``work_dir/<batch id>``. With ``raw_files`` the landing folder holds the delivered
    JSON-lines files themselves and quarantined lines are located by file only. With
    ``keys`` a micro-batch looks its keys up there instead of scanning the warehouse.
    """
    ensure_table(spark, target, contract)
    origin = ("path",) if raw_files else ("path", "line_number")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session, run_dir = batch.sparkSession, f"{work_dir}/{batch_id}"
        lines = batch.select(*origin, "line", F.struct("arrived_at", "path").alias(DELIVERY))
        parsed = parsed_once(session, parse_lines(lines, contract), run_dir)
        known, last_id = None, None
        if keys is not None:
            last_id = keys.catch_up(session, target)
            known = keys.read(session)
        load_postings(
            session, parsed, target, contract, run_dir, known=known, origin=origin, start_id=last_id, delivery=DELIVERY
        )

    source = (
        raw_line_stream(spark, landing, files_per_trigger)
        if raw_files
        else line_stream(spark, landing, files_per_trigger)
    )
    writer = (
        source.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "3 hours"
    )
    return writer.start()


def appended_since(spark: SparkSession, target: Warehouse, last_id: int) -> DataFrame:
    """Rows the warehouse gained above ``last_id``: ``posting_id, id, date, sequence_number``."""
    return target.read_appended(spark).where(F.col(ID_COLUMN) > F.lit(last_id)).select(*RESULT_COLUMNS)


def stream_null_profile(
    spark: SparkSession,
    landing: str,
    contract: Contract,
    checkpoint: str,
    totals: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps running NULL counts of every contract column over the parsed lines.

    The counts are a streaming aggregation whose state lives in the checkpoint, so a
    restart neither loses nor recounts a file. Every micro-batch replaces the table
    at ``totals`` with the current totals, one wide row.
    """
    stream = line_stream(spark, landing, files_per_trigger).select("path", "line_number", "line")
    rows = parse_lines(stream, contract)
    names = contract.payload_names
    # A filter on readable lines would move below the parser and parse each line many times over.
    readable = f"{quote(CORRUPT_COLUMN)} IS NULL"
    aggs = [F.expr(f"count_if({readable})").alias("rows")] + [
        F.expr(f"count_if({readable} AND {quote(c)} IS NULL) AS {quote(c)}") for c in names
    ]
    running = rows.groupBy().agg(*aggs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals)

    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_null_profile(spark: SparkSession, totals: str, contract: Contract) -> DataFrame:
    """The published totals as ``Labels, Null_Counts, Null_Percentages``."""
    pairs = ", ".join(
        f"named_struct('Labels', {sql_string(c)}, 'Null_Counts', {quote(c)})" for c in contract.payload_names
    )
    long = spark.read.parquet(totals).selectExpr("rows", f"inline(array({pairs}))")
    return long.select(
        "Labels",
        "Null_Counts",
        (F.try_divide(F.col("Null_Counts"), F.col("rows")) * F.lit(100.0)).alias("Null_Percentages"),
    )
