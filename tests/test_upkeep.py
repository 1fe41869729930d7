"""Change history, repair of repeated loads, added fields, campaigns and deliveries; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom.contract import Contract
from feedloom.operators.audit import website_delivery_changes
from feedloom.operators.history import latest_values, posting_periods
from feedloom.operators.repair import superseded_copies, with_undeclared_fields
from feedloom.plans.market import hiring_campaigns
from tests.helpers import spec

SMALL = Contract(
    (
        spec("id", 0, None, "generated", target="int", nullable=False),
        spec("posting_id", 1, "string", "pass", max_length=32),
        spec("sequence_number", 2, "bigint", "pass", target="bigint"),
        spec("date", 3, "string", "date", target="date"),
        spec("salary", 4, "string", "integer", target="int"),
        spec("job_title", 5, "string", "clip", 5, max_length=5),
    )
)


def day(text):
    return dt.date.fromisoformat(text)


def test_periods_start_where_content_changes(spark):
    rows = [
        ("a", 1, "2024-01-01", "9", "cook", None),
        ("a", 2, "2024-01-03", "9.5", "cook", None),  # the same once cleaned
        ("a", 3, "2024-01-05", "10", "", None),
        ("a", 2, "2024-01-05", "99", "older", None),  # replaced on the same day
        ("a", 3, "2024-01-05", "9", None, None),  # ties with the row above it: 10 is greater than 9
        ("a", 4, "2024-01-08", "10", "cooking", None),
        ("a", 5, "n/a", "11", "undated", None),
        ("a", 6, "2024-01-09", "12", "corrupt", "{"),
        ("b", None, "2024-02-01", None, None, None),
        ("", 1, "2024-02-01", "1", "no key", None),
        (None, 1, "2024-02-01", "1", "no key", None),
    ]
    schema = "posting_id string, sequence_number long, date string, salary string, job_title string, _corrupt_record string"
    feed = spark.createDataFrame(rows + rows[:4], schema)
    got = posting_periods(feed, SMALL).orderBy("posting_id", "valid_from").collect()
    assert [(r.posting_id, r.valid_from, r.valid_to, r.changed_columns, r.salary, r.job_title) for r in got] == [
        ("a", day("2024-01-01"), day("2024-01-04"), None, 9, "cook"),
        ("a", day("2024-01-05"), day("2024-01-07"), "job_title,salary", 10, None),
        ("a", day("2024-01-08"), None, "job_title", 10, "cooki"),
        ("b", day("2024-02-01"), None, None, None, None),
    ]
    assert posting_periods(feed.limit(0), SMALL).count() == 0


def test_one_row_per_posting_stays(spark):
    rows = [
        (1, "a", day("2024-01-01"), 5, "x"),
        (2, "a", day("2024-01-02"), None, "y"),
        (3, "a", day("2024-01-02"), 1, None),
        (4, "A", None, None, "x"),
        (5, None, None, 1, "x"),
        (6, None, None, 1, "x"),
        (7, None, None, 1, None),
        (8, "", None, 1, "x"),
        (9, "", None, 1, "x"),
        (10, "b", None, None, "x"),
        (11, "b", None, None, "z"),
    ]
    warehouse = spark.createDataFrame(rows, "id long, posting_id string, date date, sequence_number long, text string")
    removed = superseded_copies(warehouse)
    assert sorted((r.id, r.kept_id) for r in removed.collect()) == [(1, 3), (2, 3), (5, 6), (8, 9), (10, 11)]
    repaired = warehouse.join(removed, "id", "left_anti")
    assert superseded_copies(repaired).count() == 0


def test_fields_come_from_the_latest_version_only(spark):
    feed = spark.createDataFrame(
        [
            ("a", "2024-01-01", 9, True, "2023-1-5", "old", ["x"], None),
            ("a", "2024-01-02", 1, False, "2023", "", ["x", None, "y"], None),
            ("a", "2024-01-02", 1, True, "no date", None, [], None),  # ties with the row above
            ("a", "2024-01-03", 1, True, None, "corrupt", None, "{"),
            (None, "2024-01-03", 1, True, None, "no key", None, None),
        ],
        "posting_id string, date string, sequence_number long, duplicate boolean, first_posting string,"
        " organization string, professional_skill_terms array<string>, _corrupt_record string",
    )
    warehouse = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "A")], "id long, posting_id string")
    got = [tuple(r) for r in with_undeclared_fields(warehouse, feed).orderBy("id").collect()]
    found, missing = (True, day("2023-01-01"), None, "x,y"), (None,) * 4
    assert got == [(1, "a", *found), (2, "a", *found), (3, None, *missing), (4, "A", *missing)]


def test_campaigns_join_days_without_a_gap(spark, scratch):
    rows = [
        (1, "a", "2024-01-01", "2024-01-03", "X", "cook", "old"),  # replaced by the next row
        (2, "a", "2024-01-01", "2024-01-02", "X", "cook", "p"),
        (3, "b", "2024-01-03", "2024-01-05", "X", "cook", "p"),  # starts the day after
        (4, None, "2024-01-05", None, "X", "cook", "q"),
        (5, None, "2024-01-07", "2024-01-01", "X", "cook", None),  # a gap of one day; ends before it starts
        (6, None, "2024-01-01", None, "X", "Cook", "p"),
        (7, None, None, "2024-01-01", "X", "cook", "p"),
        (8, None, "2024-01-01", None, None, "cook", "p"),
    ]
    names = "id long, posting_id string, date string, expiration_date string, advertiser_name string, job_title string, location string"
    warehouse = spark.createDataFrame(rows, names).selectExpr(
        "id", "posting_id", "date(date) date", "date(expiration_date) expiration_date", "advertiser_name", "job_title", "location"
    )
    warehouse.write.parquet(f"{scratch}/warehouse_postings.parquet")
    got = sorted(tuple(r) for r in hiring_campaigns(spark, scratch).collect())
    assert got == [
        ("X", "Cook", day("2024-01-01"), day("2024-01-01"), 1, 1, 1),
        ("X", "cook", day("2024-01-01"), day("2024-01-05"), 3, 2, 2),
        ("X", "cook", day("2024-01-07"), day("2024-01-07"), 1, 0, 1),
    ]


def test_silent_websites_show_up_with_zero(spark):
    rows = [("f/1/x", "w", "a"), ("f/1/y", "w", "b"), ("f/1/y", "w", "b"), ("f/2/x", "w", "a"), ("f/3/x", "v", None), ("f/4/x", "", "a")]
    feed = spark.createDataFrame(rows, "source_path string, source_website string, posting_id string")
    got = sorted(tuple(r) for r in website_delivery_changes(feed).collect())
    assert got == [
        ("v", "f/3/", 0, None, None),
        ("v", "f/4/", 0, 0.0, None),
        ("w", "f/1/", 2, None, None),
        ("w", "f/2/", 1, 2.0, -50.0),
        ("w", "f/3/", 0, 1.5, -100.0),
        ("w", "f/4/", 0, 1.0, -100.0),
    ]


def test_versions_are_reduced_before_the_only_shuffle(spark):
    versions = spark.range(10).selectExpr("id % 2 AS key", "id AS place", "string(id) AS text")
    latest = latest_values(versions, ["key"], [F.col("place")], ["text"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("partial_max")
    assert sorted(tuple(r) for r in latest.collect()) == [(0, "8"), (1, "9")]
