"""The live table: newer versions replace stored ones; all postings are made up."""

import datetime as dt

from feedloom.streaming.live_table import publish, read_live_table, stream_live_table
from tests.helpers import NINE
from tests.test_streaming import land

STORED = [
    ("old", dt.date(2023, 1, 5), 1, "ten"),
    ("tie", dt.date(2023, 1, 5), 7, "stored"),
    ("late", dt.date(2023, 9, 9), 1, "stored"),
    ("late", None, 99, "loaded twice"),
    ("bad", None, None, "stored"),
    (None, dt.date(2023, 1, 1), 1, "no key"),
    ("", dt.date(2023, 1, 1), 1, "no key"),
]
FILE_A = [
    '{"posting_id":"old","sequence_number":2,"date":"2023-01-05","advertiser_name":"newer"}',
    '{"posting_id":"tie","sequence_number":7,"date":"2023-01-05","advertiser_name":"other"}',
    '{"posting_id":"late","sequence_number":5,"date":"2023-02-01"}',
    '{"posting_id":"bad","sequence_number":3,"date":"2023-05-01","salary":"9999999999"}',
    '{"posting_id":"bad","sequence_number":2,"date":"2023-04-01","advertiser_name":"valid"}',
    '{"posting_id":"cut',
    '{"posting_id":""}',
]
FILE_B = ['{"posting_id":"old","sequence_number":1,"date":"2023-03-01","advertiser_name":"newest"}', '{"posting_id":"New ","date":"soon"}']


def test_latest_versions_replace_older_ones(spark, scratch):
    stored = spark.createDataFrame(STORED, "posting_id string, date date, sequence_number long, advertiser_name string")
    log, landing = f"{scratch}/log", f"{scratch}/landing"
    table = lambda: {r.posting_id: (r.origin, r.sequence_number, r.advertiser_name) for r in read_live_table(spark, stored, NINE, log).collect()}
    run = lambda: stream_live_table(spark, landing, NINE, log, f"{scratch}/checkpoint", f"{scratch}/work").awaitTermination()
    assert set(table()) == {"old", "tie", "late", "bad"}
    land(spark, landing, "a", FILE_A)
    run()
    first = {"old": ("incoming", 2, "newer"), "tie": ("warehouse", 7, "stored"), "late": ("warehouse", 1, "stored"), "bad": ("incoming", 2, "valid")}
    assert table() == first
    rejected = spark.read.parquet(f"{scratch}/work/*/rejected").collect()
    assert [(r.posting_id, r.column_name, r.reason) for r in rejected] == [("bad", "salary", "out_of_range")]
    quarantine = spark.read.parquet(f"{scratch}/work/*/quarantine").collect()
    assert sorted((r.path, r.line_number, r.reason) for r in quarantine) == [("a", 6, "corrupt"), ("a", 7, "null_key")]
    land(spark, landing, "b", FILE_B)
    land(spark, landing, "a", FILE_A)  # delivered again
    run()
    assert table() == first | {"old": ("incoming", 1, "newest"), "New ": ("incoming", None, None)}
    batches = spark.read.parquet(log).select("batch").distinct().count()
    run()
    assert spark.read.parquet(log).select("batch").distinct().count() == batches
    written = publish(read_live_table(spark, stored, NINE, log), f"{scratch}/table")
    assert written.count() == 5
