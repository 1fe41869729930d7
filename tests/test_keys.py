"""The bucketed key table: lookups without a shuffle of the stored keys, and streams that use it."""

import re
import uuid

from feedloom.operators.changes import new_records
from feedloom.sources.keys import KeyTable
from feedloom.sources.warehouse import Warehouse, append_rows, ensure_table
from feedloom.streaming.ingest import stream_feed_ingest
from tests.helpers import NINE
from tests.test_streaming import FILE_A, FILE_B, land


def test_stored_keys_are_not_shuffled(spark, scratch):
    table = Warehouse(path=f"{scratch}/table")
    ensure_table(spark, table, NINE)
    keys = KeyTable(f"keys_{uuid.uuid4().hex}", buckets=8)
    assert keys.catch_up(spark, table) == 0 and keys.read(spark).count() == 0
    append_rows(spark, spark.createDataFrame([(i, f"k{i}" if i % 7 else None) for i in range(1, 50)], "id int, posting_id string"), table)
    assert keys.catch_up(spark, table) == keys.catch_up(spark, table) == keys.last_id(spark) == 49
    assert keys.read(spark).count() == 42
    feed = spark.createDataFrame([("k1",), ("k7",), ("x",), (None,)], "posting_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = new_records(feed, keys.read(spark))
        assert {r.posting_id for r in new.collect()} == {"k7", "x", None}
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The steps above the scan of the stored keys, up to the join that uses them.
    scan = next(i for i, line in enumerate(plan.splitlines()) if "Bucketed: true" in line)
    above = plan.splitlines()[:scan]
    join = max(i for i, line in enumerate(above) if "SortMergeJoin" in line)
    assert not [line for line in above[join:] if re.search(r"\bExchange\b", line)]


def test_a_stream_with_stored_keys_loads_each_posting_once(spark, scratch):
    target, keys = Warehouse(path=f"{scratch}/wh"), KeyTable(f"keys_{uuid.uuid4().hex}", buckets=3)
    for name, lines in (("a", FILE_A), ("b", FILE_B), ("a", FILE_A)):
        land(spark, f"{scratch}/landing", name, lines)
        stream_feed_ingest(spark, f"{scratch}/landing", target, NINE, f"{scratch}/ckpt", f"{scratch}/batches", keys=keys).awaitTermination()
    rows = target.read(spark).collect()
    assert sorted(r.posting_id for r in rows) == ["k1", "k2", "k4"] and sorted(r.id for r in rows) == [1, 2, 3]
