"""A feed where one key holds a third of the rows and many rows have no key."""

from pyspark.sql import functions as F

from feedloom.operators.changes import dedup_latest, new_records
from feedloom.plans.load import load_postings
from feedloom.sources.warehouse import Warehouse
from tests.helpers import NINE


def skewed_feed(spark, n=30000):
    ids = spark.range(n).repartition(16)
    key = (
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 10 == 1, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))
    )
    return ids.select(
        key.alias("posting_id"),
        F.col("id").alias("sequence_number"),
        F.date_format(F.date_add(F.lit("2023-01-01"), (F.col("id") % 300).cast("int")), "yyyy-MM-dd").alias("date"),
        F.lit(None).cast("string").alias("_corrupt_record"),
        F.lit("s").alias("source_path"),
    )


def test_hot_key_and_null_group_keep_one_latest_row(spark):
    feed = skewed_feed(spark)
    kept = dedup_latest(feed)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
    hot = kept.where(F.col("posting_id") == "hot").collect()
    # Hot keys are multiples of 3: the latest day offset is 297, reached last by id 29997.
    assert len(hot) == 1 and hot[0].date == "2023-10-25" and hot[0].sequence_number == 29997
    assert kept.where(F.col("posting_id").isNull()).count() == 1
    assert kept.count() == 1 + 1 + feed.where("posting_id LIKE 'k%'").count()


def test_hot_key_survives_the_change_check_and_load(spark, scratch):
    feed = skewed_feed(spark)
    known = spark.createDataFrame([("k2",), ("k5",)], "posting_id string")
    delta = new_records(feed, known)
    assert delta.where("posting_id = 'hot'").count() == 10000
    assert delta.where("posting_id IS NULL").count() == feed.where("posting_id IS NULL").count()
    result = load_postings(spark, feed, Warehouse(path=f"{scratch}/wh"), NINE, f"{scratch}/r")
    rows = result.appended
    assert rows.where("posting_id = 'hot'").count() == 1
    assert rows.count() == rows.select("id").distinct().count() == result.counts["loaded"]
