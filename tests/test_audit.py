"""Audits on small tables built in the test."""

from feedloom.operators.audit import warehouse_duplicate_keys


def test_duplicate_copies_compare_nulls_by_position(spark):
    rows = [
        (1, "k1", "a", None),
        (2, "k1", None, "a"),
        (3, "k2", None, "b"),
        (4, "k2", None, "b"),
        (5, "k3", "x", "y"),
        (6, None, "x", "y"),
        (7, None, "x", "z"),
    ]
    df = spark.createDataFrame(rows, "id long, posting_id string, c1 string, c2 string")
    got = {r.posting_id: tuple(r)[1:] for r in warehouse_duplicate_keys(df).collect()}
    assert got == {"k1": (2, 1, 2, True), "k2": (2, 3, 4, False)}


def test_stage_counts(spark):
    from feedloom.operators.profile import stage_counts

    keys = lambda values: spark.createDataFrame([(v,) for v in values], "posting_id string")
    count = lambda feed, history: {r.stage: r.rows for r in stage_counts(keys(feed), keys(history)).collect()}
    got = count(["a", "a", "b", "c", "c", None, None, ""], ["a", "a", "z", None])
    assert got == {"feed": 8, "history": 4, "delta": 6, "deduplicated": 4}
    assert count([], []) == {"feed": 0, "history": 0, "delta": 0, "deduplicated": 0}


def test_skip_if_empty(spark):
    from feedloom.sources.warehouse import skip_if_empty

    a, seen = spark.range(5), []
    assert not skip_if_empty(a.where("false"), seen.append)
    assert skip_if_empty(a, seen.append) and len(seen) == 1
