"""Lines that look readable but are not one JSON object of the declared shape."""

from feedloom.sources.feed import line_fields, line_reject_reasons, parse_lines
from tests.helpers import NINE

# Made up for the test: each line with the reason it is refused for, or None.
LINES = [
    ('{"posting_id":"a","sequence_number":1}', None),
    ('{"posting_id":"b"}{"posting_id":"c"}', "malformed"),
    ('{"posting_id":"d"},{"posting_id":"e"}', "malformed"),
    ('{"posting_id":"f"} junk', "malformed"),
    ("{'posting_id':'g'}", "malformed"),
    ('{"posting_id":true}', "wrong_shape"),
    ('{"posting_id":{"a":1}}', "wrong_shape"),
    ('{"posting_id":"h","region":{"value":[1]}}', "wrong_shape"),
    ('{"posting_id":"i","it_skills":[{"value":"x"},{"value":false}]}', "wrong_shape"),
    ('{"posting_id":"j","sequence_number":5.0}', "wrong_shape"),
    ('{"posting_id":"true","salary":"{x}"}', None),
    ('{"posting_id":1e3,"salary":12.50,"date":"a \\" 1.5","sequence_number":7}', None),
    ("[1]", "malformed"),
]


def _lines(spark):
    return spark.createDataFrame([(i, text) for i, (text, _) in enumerate(LINES)], "n int, line string")


def test_refused_lines_keep_their_text_and_reason(spark):
    parsed = {r.n: r for r in parse_lines(_lines(spark), NINE).collect()}
    assert {n: r._corrupt_record for n, r in parsed.items()} == {
        i: text if reason else None for i, (text, reason) in enumerate(LINES)
    }
    reasons = {r.n: r.reason for r in line_reject_reasons(_lines(spark), NINE).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(LINES) if reason}


def test_numbers_in_text_fields_keep_their_literal_text(spark):
    row = next(r for r in parse_lines(_lines(spark), NINE).collect() if r.n == 11)
    assert (row.posting_id, row.salary, row.date, row.sequence_number) == ("1e3", "12.50", 'a " 1.5', 7)


def test_repeated_keys_count_once_with_their_last_value(spark):
    lines = spark.createDataFrame([('{"a":1,"b":null,"a":null}',), ('{"a":2,"b":3} x',)], "line string")
    assert sorted((r.key, r.value is None) for r in line_fields(lines).collect()) == [("a", True), ("b", True)]


def test_negative_zero_keeps_its_text(spark):
    lines = spark.createDataFrame([('{"posting_id":"a","salary":-0}',), ('{"posting_id":"b","salary":-05}',), ('{"posting_id":"c","salary":-10,"sequence_number":-0}',)], "line string")
    found = {r.posting_id: (r.salary, r.sequence_number) for r in parse_lines(lines, NINE).collect() if r._corrupt_record is None}
    assert found == {"a": ("-0", None), "c": ("-10", 0)}
