"""Physical plans: built-in expressions only, pushed filters, map-side reduction."""

import datetime as dt
import os

from feedloom.functions import lookback_window
from feedloom.operators.changes import dedup_latest
from feedloom.operators.profile import null_profile
from feedloom.operators.rules import normalize_postings
from feedloom.plans.tables import read_contract, read_table
from feedloom.sources.warehouse import Warehouse, read_history


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = normalize_postings(read_table(spark, folder, "feed_postings"), read_contract(spark, folder))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_version_choice_limits_before_the_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(dedup_latest(read_table(spark, folder, "feed_postings")))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    assert text.rfind("Exchange") < partial or text.count("WindowGroupLimit") >= 2


def test_history_reads_key_and_date_with_pushed_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    target = Warehouse(path=f"{folder}/warehouse_postings.parquet")
    history = read_history(spark, target, lookback_window(dt.date(2025, 1, 15), 180), columns=("posting_id",))
    text = plan_text(history)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-07-01), LessThanOrEqual(date,2024-12-31)]" in text
    assert "ReadSchema: struct<date:date,posting_id:string>" in text


def test_profile_is_one_aggregation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(null_profile(read_table(spark, folder, "feed_postings")))
    assert text.count("Exchange") <= 1


def test_known_keys_are_reduced_to_the_feeds_before_the_anti_join(spark, data_dir):
    from feedloom.operators.changes import new_records

    folder = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, folder, "feed_postings")
    known = read_table(spark, folder, "warehouse_postings").select("posting_id")
    plan = new_records(feed, known)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan
