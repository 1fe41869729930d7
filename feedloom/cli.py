"""Command line: ``spark-submit feedloom/cli.py load|stream|profile ...``.

``load`` runs one scheduled load, ``stream`` keeps loading what lands in a drop folder, and
``profile`` shows how complete the recent feed files are.

Connection passwords are taken from an environment variable named on the command
line, never from the arguments themselves, so they do not show in process lists.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from feedloom.contract import Contract
from feedloom.operators.profile import null_profile, rank_null_columns
from feedloom.plans.runs import scheduled_load
from feedloom.session import ensure_checkpoint_dir, run_folder
from feedloom.sources.feed import read_listed_files
from feedloom.sources.listing import list_objects, select_feed_files
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.ingest import stream_feed_ingest


def limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _add_warehouse(p: argparse.ArgumentParser) -> None:
    p.add_argument("--warehouse", help="Parquet folder of the warehouse table")
    p.add_argument("--jdbc-url", help="JDBC URL of the warehouse database")
    p.add_argument("--jdbc-table", help="warehouse table in that database")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="environment variable holding the password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-partitions", type=int, help="connections that read the table in parallel")
    p.add_argument("--jdbc-partition-column", default="id", help="number or date column that divides the reads")


def _add_selection(p: argparse.ArgumentParser) -> None:
    p.add_argument("--feed-root", required=True, help="folder holding one sub-folder per month")
    p.add_argument("--months", type=limit, default=6, help="folders to read, or 'all'")
    p.add_argument("--files", type=limit, default=2, help="files per folder, or 'all'")
    p.add_argument("--spread", type=int, help="tasks to parse the lines; by default as the files' sizes need")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedloom")
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="append the new postings of the recent feed files")
    stream = sub.add_parser("stream", help="append the new postings of files as they land")
    profile = sub.add_parser("profile", help="share of missing values per field of the recent feed files")
    for command in (load, stream, profile):
        command.add_argument("--contract", required=True, help="Parquet table of the column contract")
    for command in (load, stream):
        _add_warehouse(command)
    for command in (load, profile):
        _add_selection(command)
    load.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    load.add_argument("--lookback-days", type=limit, default=180, help="history window, or 'all'")
    load.add_argument("--ledger", help="Parquet folder recording fetched files")
    stream.add_argument("--drop", required=True, help="folder where JSON-lines files land")
    stream.add_argument("--state", required=True, help="folder of this stream's checkpoint and batches")
    stream.add_argument("--every", help="interval such as '3 hours'; without it the stream stops when it has caught up")
    return p


def warehouse_of(args: argparse.Namespace) -> Warehouse:
    if args.jdbc_url:
        options = {}
        if args.jdbc_user:
            options["user"] = args.jdbc_user
        if args.jdbc_password_env:
            options["password"] = os.environ[args.jdbc_password_env]
        if args.jdbc_driver:
            options["driver"] = args.jdbc_driver
        return Warehouse(
            jdbc_url=args.jdbc_url, table=args.jdbc_table, options=options,
            partition_column=args.jdbc_partition_column, num_partitions=args.jdbc_partitions,
        )
    if not args.warehouse:
        raise SystemExit("give --warehouse or --jdbc-url with --jdbc-table")
    return Warehouse(path=args.warehouse)


def run_load(spark: SparkSession, args: argparse.Namespace, contract: Contract) -> dict:
    result = scheduled_load(
        spark,
        list_objects(spark, args.feed_root),
        None,
        warehouse_of(args),
        contract,
        run_folder(spark, "load"),
        as_of=args.as_of,
        months=args.months,
        files_per_folder=args.files,
        lookback_days=args.lookback_days,
        ledger_path=args.ledger,
        spread=args.spread,
    )
    return {"as_of": args.as_of.isoformat(), **result.counts}


def run_stream(spark: SparkSession, args: argparse.Namespace, contract: Contract) -> dict:
    query = stream_feed_ingest(
        spark, args.drop, warehouse_of(args), contract, f"{args.state}/checkpoint", f"{args.state}/batches",
        available_now=args.every is None, processing_time=args.every, raw_files=True,
    )
    query.awaitTermination()
    return {"stream": str(query.id)}


def run_profile(spark: SparkSession, args: argparse.Namespace, contract: Contract) -> dict:
    selected = select_feed_files(list_objects(spark, args.feed_root), args.months, args.files)
    feed = read_listed_files(spark, selected, contract.raw_schema(), args.spread)
    ranked = rank_null_columns(null_profile(feed, contract.payload_names), "Null_Percentages")
    return {r["Labels"]: r["Null_Percentages"] for r in ranked.collect()}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Runs one command and prints its result as one JSON line."""
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("feedloom").getOrCreate()
    ensure_checkpoint_dir(spark)
    contract = Contract.from_table(spark.read.parquet(args.contract))
    result = {"load": run_load, "stream": run_stream, "profile": run_profile}[args.command](spark, args, contract)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
