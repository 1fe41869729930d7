"""Small contracts and feeds built inside the tests."""

from __future__ import annotations

from feedloom.contract import ColumnSpec, Contract


def spec(name, position, raw_type, rule, rule_arg=None, target="varchar", max_length=None, nullable=True):
    return ColumnSpec(name, position, raw_type, rule, rule_arg, target, max_length, nullable)


# The nine raw columns of the golden feed, with their rules and warehouse types.
NINE = Contract(
    (
        spec("id", 0, None, "generated", target="int", nullable=False),
        spec("posting_id", 1, "string", "pass", max_length=32),
        spec("sequence_number", 2, "bigint", "pass", target="bigint"),
        spec("date", 3, "string", "date", target="date"),
        spec("salary", 4, "string", "integer", target="int"),
        spec("advertiser_name", 5, "string", "clip", 255, max_length=255),
        spec("region", 6, "code", "code", max_length=2),
        spec("working_hours_type", 7, "code", "integer_code", max_length=1),
        spec("it_skills", 8, "array<code>", "join_list", target="text"),
        spec("advertiser_email", 9, "string", "first_items", 5, max_length=255),
    )
)

# Golden feed records: NULL and missing keys, versions, bad dates and numbers.
GOLDEN_LINES = [
    '{"posting_id":"p1","sequence_number":1,"date":"2023-07-31","salary":"50000"}',
    '{"posting_id":"p2","sequence_number":2,"date":"2023-07-02","salary":"41000"}',
    '{"posting_id":"p2","sequence_number":3,"date":"2023-07-09","salary":"42000.9","region":{"value":"09"},'
    '"working_hours_type":{"value":"01"},"it_skills":[{"value":"sql"},{"value":null},{"value":"etl"}],'
    '"advertiser_email":"a, b,,c,d,e,f"}',
    '{"posting_id":"p3","sequence_number":4,"date":"2023-01-31","salary":"n/a","region":{"value":7},'
    '"it_skills":[],"advertiser_email":""}',
    '{"posting_id":"p4","sequence_number":5,"date":"2023-08-01","salary":39000,"region":{"value":""},'
    '"advertiser_email":" "}',
    '{"posting_id":"p5","sequence_number":6,"date":"2023-02-30"}',
    '{"posting_id":"p6","sequence_number":7,"date":"2023-02-01"}',
    '{"posting_id":null,"sequence_number":8,"date":"2023-06-01"}',
    '{"sequence_number":9,"date":"2023-06-02"}',
]
