"""The warehouse as a JDBC table, on an embedded in-process Derby database."""

from feedloom.plans.load import load_postings
from feedloom.sources.feed import parse_lines
from feedloom.sources.warehouse import Warehouse, ensure_table, read_history
from tests.helpers import NINE
from tests.test_load import LINES


def test_jdbc_load_and_rerun(spark, scratch):
    target = Warehouse(
        jdbc_url=f"jdbc:derby:{scratch}/db;create=true",
        table="POSTINGS",
        options={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        varchar_columns=("posting_id",),
    )
    assert ensure_table(spark, target, NINE)
    assert not ensure_table(spark, target, NINE)
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(LINES)], "line_number long, line string")
    feed = parse_lines(lines, NINE)
    first = load_postings(spark, feed, target, NINE, f"{scratch}/r1", origin=("line_number",))
    assert sorted(r.posting_id for r in first.appended.collect()) == ["a1", "c3", "g7"]
    again = load_postings(spark, feed, target, NINE, f"{scratch}/r2", origin=("line_number",))
    assert again.counts["loaded"] == 0
    ranges = Warehouse(jdbc_url=target.jdbc_url, table=target.table, options=target.options, num_partitions=2).read(spark)
    assert ranges.rdd.getNumPartitions() == 2
    assert sorted(r.id for r in ranges.select("id").collect()) == [1, 2, 3]
    import datetime as dt

    window = read_history(spark, target, (dt.date(2023, 5, 1), dt.date(2023, 5, 31)), columns=("posting_id",))
    assert sorted(r.posting_id for r in window.collect()) == ["a1", "g7"]
