"""Schema drift: types of made-up lines against a small contract."""

from feedloom.operators.drift import schema_drift
from tests.helpers import NINE

LINES = [
    ("in/a/1", '{"posting_id":"p","sequence_number":1,"date":5,"salary":1.0,"region":{"value":"1"},"it_skills":[{"value":"x"},null,{}]}'),
    ("in/a/2", '{"posting_id":"p","sequence_number":1e3,"region":{"value":2},"it_skills":[],"new":null,"posting_id":7}'),
    ("in/a/2", '{"posting_id":null,"sequence_number":99999999999999999999,"region":{},"it_skills":[1],"new":{"a":1}}'),
    ("in/a/2", '{"posting_id":"p"} x'),
    ("in/b/1", "{}"),
    ("in/c/1", "[1]"),
]


def test_types_per_folder_and_field(spark):
    rows = schema_drift(spark.createDataFrame(LINES, "path string, line string"), NINE).collect()
    found = {(r.folder, r.field): (r.found_types, r.lines, r.refused_lines, r.status) for r in rows}
    assert len(rows) == len(found) == 9 + 1 + 9
    assert found["in/a/", "posting_id"] == ("bigint,string", 2, 0, "same")
    assert found["in/a/", "sequence_number"] == ("bigint,double", 3, 2, "changed")
    assert found["in/a/", "salary"] == ("double", 1, 0, "same")
    assert found["in/a/", "region"] == ("code,object", 3, 1, "changed")
    assert found["in/a/", "it_skills"] == ("array,array<code>", 3, 1, "changed")
    assert found["in/a/", "new"] == ("code", 1, 0, "undeclared")
    assert found["in/b/", "date"] == ("", 0, 0, "missing")
