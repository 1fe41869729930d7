"""Scalar rules on edge values, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.operators.profile import null_profile
from feedloom.functions import (
    blanks_to_null,
    cap_delimited_list,
    clip_string,
    code_value,
    code_value_int,
    join_code_list,
    lookback_window,
    lookback_window_columns,
    to_calendar_date,
    to_integer,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def values(spark, items, fn, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in items], ddl)
    return [r[0] for r in df.select(fn("x")).collect()]


def test_integer_rule(spark, ansi):
    good = [" 42 ", "+7", "12.7", "-12.7", ".5", "12.", "007", "-0.9"]
    assert values(spark, good, to_integer) == [42, 7, 12, -12, 0, 12, 7, 0]
    bad = ["", "abc", "1e3", "1,000", "1.2.3", "9223372036854775808", "n/a", ".", "+", None]
    assert values(spark, bad, to_integer) == [None] * len(bad)


def test_integer_rule_limits_32_bits(spark, ansi):
    got = values(spark, ["2147483647", "2147483648", "-2147483648", "-2147483649"], lambda c: to_integer(c, "int"))
    assert got == [2147483647, None, -2147483648, None]


def test_date_rule(spark, ansi):
    got = values(
        spark,
        ["2023-7-5", "2023-07-05T10:00:00Z", "2023-07", "2023", " 2023-07-05 ", "2024-02-29 08:00"],
        to_calendar_date,
    )
    assert got == [
        dt.date(2023, 7, 5), dt.date(2023, 7, 5), dt.date(2023, 7, 1),
        dt.date(2023, 1, 1), dt.date(2023, 7, 5), dt.date(2024, 2, 29),
    ]
    bad = ["", "2023-02-30", "05.07.2023", "2023-13-01", "23-07-05", "2023-07-05x", None]
    assert values(spark, bad, to_calendar_date) == [None] * len(bad)


def test_code_rules(spark, ansi):
    ddl = "x struct<value: string>"
    rows = [({"value": "01"},), ({"value": "x"},), ({"value": None},), (None,), ({"value": ""},)]
    df = spark.createDataFrame(rows, ddl)
    assert [r[0] for r in df.select(code_value("x")).collect()] == ["01", "x", None, None, ""]
    assert [r[0] for r in df.select(code_value_int("x")).collect()] == [1, None, None, None, None]


def test_join_list(spark, ansi):
    ddl = "x array<struct<value: string>>"
    rows = [
        ([{"value": "a"}, {"value": None}, {"value": ""}, {"value": "b"}],),
        ([{"value": ""}, {"value": ""}],),
        ([{"value": "1"}, {"value": "2"}, {"value": "1"}],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, ddl)
    assert [r[0] for r in df.select(join_code_list("x")).collect()] == ["a,,b", ",", "1,2,1", "", ""]


def test_first_items_and_clip(spark, ansi):
    assert values(spark, ["a, b,,c,d,e,f", "a,b", "", None], lambda c: cap_delimited_list(c, 5)) == [
        "a, b,,c,d", "a,b", "", None,
    ]
    assert values(spark, ["äö😀xyz", "ab", None], lambda c: clip_string(c, 3)) == ["äö😀", "ab", None]


def test_blanks_to_null_only_top_level_empty_strings(spark):
    df = spark.createDataFrame([("", " ", [""], 1)], "a string, b string, c array<string>, d int")
    row = blanks_to_null(df).first()
    assert row == (None, " ", [""], 1)


@pytest.mark.parametrize(
    "as_of,days,window",
    [
        (dt.date(2024, 3, 15), 180, (dt.date(2023, 9, 1), dt.date(2024, 2, 29))),
        (dt.date(2023, 8, 15), 30, (dt.date(2023, 7, 1), dt.date(2023, 7, 31))),
        (dt.date(2023, 3, 15), 30, (dt.date(2023, 1, 1), dt.date(2023, 2, 28))),
        (dt.date(2025, 1, 15), 180, (dt.date(2024, 7, 1), dt.date(2024, 12, 31))),
    ],
)
def test_lookback_window(spark, as_of, days, window):
    assert lookback_window(as_of, days) == window
    start, end = lookback_window_columns(F.lit(as_of), days)
    assert tuple(spark.range(1).select(start, end).first()) == window


def test_null_profile_takes_any_column_name(spark):
    names = ["it's", "back\\slash'", "`tick`"]
    table = spark.createDataFrame([(None, 1, 2), (None, None, 3)], ", ".join(f"`{n.replace('`', '``')}` int" for n in names))
    assert {r.Labels: r.Null_Counts for r in null_profile(table).collect()} == dict(zip(names, (2, 1, 0)))
