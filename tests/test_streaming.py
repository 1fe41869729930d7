"""The streaming ingest: arrivals, restarts and exactly-once appends."""

from pyspark.sql import functions as F

from feedloom.sources.warehouse import Warehouse, ensure_table
from feedloom.streaming.ingest import appended_since, read_null_profile, stream_feed_ingest, stream_null_profile
from tests.helpers import NINE

FILE_A = [
    '{"posting_id":"k1","sequence_number":1,"date":"2023-01-05"}',
    '{"posting_id":"k2","sequence_number":2,"date":"2023-01-06","salary":"5"}',
    '{"posting_id":"k2","sequence_number":3,"date":"2023-01-07","salary":"6"}',
    '{"posting_id":"k3"',
    "",
]
FILE_B = [
    '{"posting_id":"k2","sequence_number":4,"date":"2023-02-01"}',
    '{"posting_id":"k4","sequence_number":5,"date":"2022-12-31"}',
    '{"posting_id":"k5","sequence_number":6,"date":"2023-02-02","salary":"9999999999"}',
]


def land(spark, landing, path, lines):
    rows = [(path, i + 1, l) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_number long, line string").withColumn(
        "arrived_at", F.current_timestamp()
    )
    df.select("path", "line_number", "arrived_at", "line").coalesce(1).write.mode("append").parquet(landing)


def test_restart_processes_only_new_files(spark, scratch):
    target = Warehouse(path=f"{scratch}/wh")
    ensure_table(spark, target, NINE)
    args = (f"{scratch}/landing", target, NINE, f"{scratch}/ckpt", f"{scratch}/batches")
    land(spark, f"{scratch}/landing", "a.jsonl.gz", FILE_A)
    stream_feed_ingest(spark, *args).awaitTermination()
    first = {r.posting_id: r.sequence_number for r in appended_since(spark, target, 0).collect()}
    assert first == {"k1": 1, "k2": 3}
    stream_feed_ingest(spark, *args).awaitTermination()
    assert target.read(spark).count() == 2
    land(spark, f"{scratch}/landing", "b.jsonl.gz", FILE_B)
    stream_feed_ingest(spark, *args).awaitTermination()
    table = target.read(spark)
    assert sorted(r.posting_id for r in table.collect()) == ["k1", "k2", "k4"]
    assert table.select("id").distinct().count() == 3
    quarantined = spark.read.parquet(f"{scratch}/batches/*/quarantine").collect()
    assert [(r.path, r.line_number) for r in quarantined] == [("a.jsonl.gz", 4)]


def test_files_of_one_batch_load_as_if_one_after_the_other(spark, scratch):
    # Made up for the test: k5's first version is too large for its column, later ones fit.
    deliveries = {
        "b.jsonl.gz": FILE_B,
        "a.jsonl.gz": [*FILE_A, '{"posting_id":"k4","sequence_number":1,"date":"2020-01-01","salary":"9999999999"}'],
        "c.jsonl.gz": [
            '{"posting_id":"k5","sequence_number":7,"date":"2021-02-02"}',
            '{"posting_id":"k1","sequence_number":9,"date":"2024-02-02","salary":"9999999999"}',
        ],
        "d.jsonl.gz": ['{"posting_id":"k5","sequence_number":8,"date":"2024-02-02"}'],
    }

    def loaded(name, groups):
        target = Warehouse(path=f"{scratch}/{name}")
        args = (f"{scratch}/{name}-landing", target, NINE, f"{scratch}/{name}-ckpt", f"{scratch}/{name}-batches")
        for group in groups:
            rows = [(p, i + 1, "abcd".index(p[0]), l) for p in group for i, l in enumerate(deliveries[p])]
            lines = spark.createDataFrame(rows, "path string, line_number long, hour int, line string")
            lines = lines.selectExpr("path", "line_number", "timestamp_seconds(3600 * hour) AS arrived_at", "line")
            lines.repartition(3).write.mode("append").parquet(args[0])
            stream_feed_ingest(spark, *args).awaitTermination()
        rejected = spark.read.parquet(f"{args[4]}/*/rejected").collect()
        found = {(r.posting_id, r.id, r.sequence_number) for r in appended_since(spark, target, 0).collect()}
        return found, sorted((r.posting_id, r.value) for r in rejected)

    together = loaded("together", [list(deliveries)])
    assert together == loaded("apart", [[p] for p in sorted(deliveries)])
    assert together[0] == {("k1", 1, 1), ("k2", 2, 3), ("k4", 3, 5), ("k5", 4, 7)}


def test_running_null_profile_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "a.jsonl.gz", FILE_A)
    stream_null_profile(spark, landing, NINE, f"{scratch}/ckpt", f"{scratch}/totals").awaitTermination()
    land(spark, landing, "b.jsonl.gz", FILE_B)
    stream_null_profile(spark, landing, NINE, f"{scratch}/ckpt", f"{scratch}/totals").awaitTermination()
    stream_null_profile(spark, landing, NINE, f"{scratch}/ckpt", f"{scratch}/totals").awaitTermination()
    profile = {r.Labels: (r.Null_Counts, r.Null_Percentages) for r in read_null_profile(spark, f"{scratch}/totals", NINE).collect()}
    assert profile["posting_id"] == (0, 0.0)
    assert profile["salary"] == (3, 50.0)
    assert profile["region"] == (6, 100.0)


def test_null_profile_takes_all_waiting_files_at_once(spark, scratch):
    landing = f"{scratch}/landing"
    for path, lines in {"a.jsonl.gz": FILE_A, "b.jsonl.gz": FILE_B, "c.jsonl.gz": FILE_A}.items():
        land(spark, landing, path, lines)
    query = stream_null_profile(spark, landing, NINE, f"{scratch}/ckpt", f"{scratch}/totals")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [13]
    profile = {r.Labels: r.Null_Counts for r in read_null_profile(spark, f"{scratch}/totals", NINE).collect()}
    assert (profile["posting_id"], profile["salary"], profile["region"]) == (0, 4, 9)


def test_raw_file_drop(spark, scratch):
    import gzip
    import os

    drop = f"{scratch}/drop"
    os.makedirs(drop)
    target = Warehouse(path=f"{scratch}/wh")
    args = (drop, target, NINE, f"{scratch}/ckpt", f"{scratch}/batches")
    with gzip.open(f"{drop}/a.jsonl.gz", "wt") as f:
        f.write("\n".join(FILE_A) + "\n")
    stream_feed_ingest(spark, *args, raw_files=True).awaitTermination()
    with gzip.open(f"{drop}/b.jsonl.gz", "wt") as f:
        f.write("\n".join(FILE_B) + "\n")
    stream_feed_ingest(spark, *args, raw_files=True).awaitTermination()
    assert sorted(r.posting_id for r in target.read(spark).collect()) == ["k1", "k2", "k4"]
    quarantined = spark.read.parquet(f"{scratch}/batches/*/quarantine").collect()
    assert len(quarantined) == 1 and quarantined[0].path.endswith("a.jsonl.gz")
