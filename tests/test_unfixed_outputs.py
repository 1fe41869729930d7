"""Jobs whose output is not fixed exactly: checked by bounds and properties."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedloom.plans import audits, extract, runs
from feedloom.plans.tables import read_table
from feedloom.sources.feed import infer_line_schema


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    approx = {r.folder: r.approx_postings for r in audits.approx_distinct_postings_by_folder(spark, folder).collect()}
    feed = read_table(spark, folder, "feed_postings")
    exact = {
        r.folder: r.n
        for r in feed.groupBy(F.regexp_extract("source_path", r"^(.*/)[^/]*$", 1).alias("folder"))
        .agg(F.count_distinct("posting_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_prototype_sample_comes_from_latest_folders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = extract.prototype_feed_sample(spark, folder).collect()
    folders = sorted({r.folder for r in read_table(spark, folder, "feed_files").select("folder").collect()})[-6:]
    assert len(rows) == 20
    assert all(any(r.source_path.startswith(f) for f in folders) for r in rows)


def test_line_schema_inference(spark):
    lines = [
        '{"a": "x", "c": {"value": "1"}, "n": 3, "l": [{"value": "s"}]}',
        '{"a": "y", "c": null, "n": 4, "extra": true}',
        '{"a": 5}',
        '{"broken": ',
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {r.field: (r.data_type, r.lines) for r in infer_line_schema(df).collect()}
    assert got["c"] == ("OBJECT<value: STRING>", 1)
    assert got["n"][1] == 2 and got["n"][0].startswith("BIGINT")
    assert got["l"] == ("ARRAY<OBJECT<value: STRING>>", 1)
    assert got["extra"] == ("BOOLEAN", 1)
    assert got["a"][1] == 3
    assert "broken" not in got


def test_monthly_run_dates_and_listing_as_of(spark):
    dates = runs.monthly_run_dates(dt.date(2023, 2, 15), dt.date(2025, 1, 15))
    assert len(dates) == 24 and dates[0] == dt.date(2023, 2, 15) and dates[-1] == dt.date(2025, 1, 15)
    listing = spark.createDataFrame(
        [("f/2024-11/", "f/2024-11/a.jsonl.gz"), ("f/2024-12/", "f/2024-12/a.jsonl.gz"), ("f/2025-01/", "f/2025-01/a.jsonl.gz")],
        "folder string, path string",
    )
    seen = [r.folder for r in runs.listing_before(listing, dt.date(2025, 1, 15)).orderBy("folder").collect()]
    assert seen == ["f/2024-11/", "f/2024-12/"]


def test_backfill_appends_unique_growing_ids(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = runs.backfill_monthly_runs(spark, folder).collect()
    start = read_table(spark, folder, "warehouse_postings").agg(F.max("id")).first()[0]
    ids = [r.id for r in out]
    assert out and len(set(ids)) == len(ids) and min(ids) > start
    by_run = {}
    for r in out:
        by_run.setdefault(r.run_as_of, []).append(r.id)
    runs_in_order = sorted(by_run)
    for earlier, later in zip(runs_in_order, runs_in_order[1:]):
        assert max(by_run[earlier]) < min(by_run[later])
    assert len({(r.run_as_of, r.posting_id) for r in out}) == len(out)
