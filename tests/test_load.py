"""Loads: quarantine, rejects, ids, reruns and retries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedloom.plans.load import load_postings
from feedloom.sources.feed import parse_lines
from feedloom.sources.warehouse import Warehouse, ensure_table
from tests.helpers import NINE

LINES = [
    '{"posting_id":"a1","sequence_number":1,"date":"2023-05-02","salary":"100"}',
    '{"posting_id":"a1","sequence_number":2,"date":"2023-05-03","salary":"200"}',
    '{"posting_id":"b2","sequence_number":3,"date":"2023-04-01","salary":"3000000000"}',
    '{"posting_id":"c3","sequence_number":4,"date":"bad"}',
    '{"posting_id":"d4","sequence_number":5,"date":"2023-06-01","region":{"value":"123"}}',
    '{"posting_id":"e5","sequence_number":6,"date":"2023-05-02","region":"scalar"}',
    '{"posting_id":"","sequence_number":7}',
    '{"sequence_number":8}',
    '{"posting_id":"f6","sequence_number":9',
    '{"posting_id":"g7","sequence_number":10,"date":"2023-05-02"}',
]


def feed(spark):
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(LINES)], "line_number long, line string")
    return parse_lines(lines, NINE)


def test_load_then_rerun(spark, scratch):
    target = Warehouse(path=f"{scratch}/wh")
    first = load_postings(spark, feed(spark), target, NINE, f"{scratch}/r1", origin=("line_number",))
    rows = {r.posting_id: r for r in first.appended.collect()}
    # a1 loads its latest version; b2 and d4 break the contract; c3 has no valid date.
    assert set(rows) == {"a1", "c3", "g7"}
    assert rows["a1"].salary == 200
    assert [r.posting_id for r in sorted(rows.values(), key=lambda r: r.id)] == ["c3", "g7", "a1"]
    assert sorted(r.id for r in rows.values()) == [1, 2, 3]
    rejected = {(r.posting_id, r.column_name, r.reason) for r in first.rejected.collect()}
    assert rejected == {("b2", "salary", "out_of_range"), ("d4", "region", "too_long")}
    reasons = sorted((r.line_number, r.reason) for r in first.quarantine.collect())
    assert reasons == [(6, "corrupt"), (7, "null_key"), (8, "null_key"), (9, "corrupt")]
    assert first.outcome_counts() == {
        "corrupt": 2, "null_key": 2, "known": 0, "superseded": 1, "rejected": 2, "loaded": 3,
    }
    again = load_postings(spark, feed(spark), target, NINE, f"{scratch}/r2", origin=("line_number",))
    assert again.counts["loaded"] == 0
    assert target.read(spark).count() == 3


def test_ids_continue_above_existing(spark, scratch):
    target = Warehouse(path=f"{scratch}/wh")
    ensure_table(spark, target, NINE)
    seed = spark.createDataFrame([(41, "zz", dt.date(2020, 1, 1))], "id int, posting_id string, date date")
    from feedloom.sources.warehouse import append_rows

    append_rows(spark, seed, target)
    result = load_postings(spark, feed(spark), target, NINE, f"{scratch}/r", origin=("line_number",))
    ids = sorted(r.id for r in result.appended.collect())
    assert ids == [42, 43, 44]
    table = target.read(spark)
    assert table.count() == table.select("id").distinct().count() == 4


def test_retry_after_partial_load_adds_only_missing(spark, scratch):
    target = Warehouse(path=f"{scratch}/wh")
    full = load_postings(spark, feed(spark), Warehouse(path=f"{scratch}/whfull"), NINE, f"{scratch}/f", origin=("line_number",))
    half = full.appended.where(F.col("posting_id") < "d")
    ensure_table(spark, target, NINE)
    from feedloom.sources.warehouse import append_rows

    append_rows(spark, half, target)
    retry = load_postings(spark, feed(spark), target, NINE, f"{scratch}/r", origin=("line_number",))
    assert sorted(r.posting_id for r in retry.appended.collect()) == ["g7"]
    assert target.read(spark).select("posting_id").distinct().count() == target.read(spark).count() == 3


def test_empty_delta_writes_flat_stage_and_appends_nothing(spark, scratch):
    target = Warehouse(path=f"{scratch}/wh")
    empty = feed(spark).where("false")
    result = load_postings(spark, empty, target, NINE, f"{scratch}/r", origin=("line_number",))
    assert result.counts["loaded"] == 0
    stage = spark.read.parquet(f"{scratch}/r/checked")
    assert "region" in stage.columns and dict(stage.dtypes)["region"] == "string"
    assert target.read(spark).count() == 0


def test_ids_dense_across_many_partitions(spark, scratch):
    from tests.helpers import NINE as contract

    lines = [
        f'{{"posting_id":"k{i:05d}","sequence_number":{i},"date":"2023-{1 + i % 12:02d}-{1 + i % 28:02d}"}}'
        for i in range(3000)
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_number long, line string").repartition(7)
    target = Warehouse(path=f"{scratch}/wh")
    result = load_postings(spark, parse_lines(df, contract), target, contract, f"{scratch}/r", origin=("line_number",))
    rows = result.appended.collect()
    assert result.counts["loaded"] == len(rows) == 3000
    assert sorted(r.id for r in rows) == list(range(1, 3001))
    by_id = sorted(rows, key=lambda r: r.id)
    assert all(a.date <= b.date for a, b in zip(by_id, by_id[1:]))


def test_stored_rows_stay_in_their_folder(spark, scratch):
    """A table on a read-only folder shows its rows, continues its ids and appends elsewhere."""
    stored = Warehouse(path=f"{scratch}/stored")
    load_postings(spark, feed(spark).where("posting_id < 'c'"), stored, NINE, f"{scratch}/r1", origin=("line_number",))
    before = sorted(os.listdir(stored.path))
    table = Warehouse(path=f"{scratch}/new", base=(stored.path,))
    result = load_postings(spark, feed(spark), table, NINE, f"{scratch}/r2", origin=("line_number",))
    assert sorted((r.posting_id, r.id) for r in result.appended.collect()) == [("c3", 2), ("g7", 3)]
    assert sorted(r.posting_id for r in table.read(spark).collect()) == ["a1", "c3", "g7"]
    assert sorted(os.listdir(stored.path)) == before and spark.read.parquet(table.path).count() == 2
    assert result.outcome_counts()["known"] == 2 and result.outcome_counts()["superseded"] == 0
