"""The integer and date rules against a plain-Python statement of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.functions import to_calendar_date, to_integer

NUMBERISH = st.text(alphabet=" +-.0123456789e,x", max_size=12)
DATEISH = st.one_of(
    st.builds(
        lambda y, m, d, tail: f"{y}-{m}-{d}{tail}",
        st.integers(1990, 2030),
        st.integers(0, 14),
        st.integers(0, 33),
        st.sampled_from(["", "T10:00:00Z", " 08:00", "x", "  "]),
    ),
    st.builds(lambda y, m: f"{y}-{m:02d}", st.integers(1990, 2030), st.integers(0, 13)),
    st.text(alphabet="0123456789-T .", max_size=12),
)


def integer_rule(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", text):
        return None
    sign, digits = re.match(r"\s*([+-]?)(\d*)", text).groups()
    value = int(sign + "0" + digits)
    return value if -(2**63) <= value < 2**63 else None


def date_rule(text):
    m = re.fullmatch(r"\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def spark_values(spark, items, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(fn("x")).collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBERISH, min_size=50, max_size=80))
def test_integer_rule_matches_python(spark, items):
    assert spark_values(spark, items, to_integer) == [integer_rule(v) for v in items]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATEISH, min_size=50, max_size=80))
def test_date_rule_matches_python(spark, items):
    assert spark_values(spark, items, to_calendar_date) == [date_rule(v) for v in items]


LISTISH = st.text(alphabet=st.sampled_from(list("ab, ") + ["ä", "😀"]), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LISTISH, min_size=40, max_size=60), st.integers(1, 6))
def test_item_cap_and_clip_match_python(spark, items, n):
    from feedloom.functions import cap_delimited_list, clip_string

    capped = spark_values(spark, items, lambda c: cap_delimited_list(c, n))
    assert capped == [",".join(v.split(",")[:n]) for v in items]
    clipped = spark_values(spark, items, lambda c: clip_string(c, n))
    assert clipped == [v[:n] for v in items]
