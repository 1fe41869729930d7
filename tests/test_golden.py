"""The golden feed through change detection and cleaning."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom.operators.changes import extract_changes, new_records
from feedloom.operators.profile import null_profile
from feedloom.operators.rules import normalize_postings
from feedloom.sources.feed import parse_lines
from tests.helpers import GOLDEN_LINES, NINE


def golden_feed(spark):
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(GOLDEN_LINES)], "line_number long, line string")
    return parse_lines(lines, NINE).drop("line_number")


def golden_history(spark):
    rows = [("p1", "2023-07-31"), ("p6", "2023-02-01"), ("p3", "2023-01-31"), ("p4", "2023-08-01"), ("p5", None), (None, "2023-06-01")]
    return spark.createDataFrame(rows, "posting_id string, d string").select(
        "posting_id", F.to_date("d").alias("date")
    )


def test_golden_extract_then_normalize(spark):
    delta = extract_changes(golden_feed(spark), golden_history(spark), dt.date(2023, 8, 15), 180)
    out = normalize_postings(delta, NINE).collect()
    got = [
        (r.posting_id, r.sequence_number, r.date, r.salary, r.region, r.working_hours_type, r.it_skills, r.advertiser_email)
        for r in out
    ]
    assert got == [
        ("p5", 6, None, None, None, None, None, None),
        ("p3", 4, dt.date(2023, 1, 31), None, "7", None, None, None),
        (None, 9, dt.date(2023, 6, 2), None, None, None, None, None),
        ("p2", 3, dt.date(2023, 7, 9), 42000, "09", 1, "sql,etl", "a, b,,c,d"),
        ("p4", 5, dt.date(2023, 8, 1), 39000, None, None, None, " "),
    ]
    assert all(r.advertiser_name is None for r in out)


def test_golden_against_all_history(spark):
    delta = new_records(golden_feed(spark), golden_history(spark))
    keys = sorted((r.posting_id or "") for r in normalize_postings(delta, NINE).collect())
    assert keys == ["", "p2"]


def test_golden_null_counts(spark):
    profile = null_profile(golden_feed(spark).drop("_corrupt_record"))
    counts = {r.Labels: r.Null_Counts for r in profile.collect()}
    assert counts == {
        "advertiser_name": 9, "working_hours_type": 8, "it_skills": 7, "advertiser_email": 6,
        "region": 6, "salary": 4, "posting_id": 2, "date": 0, "sequence_number": 0,
    }
