"""Pseudonyms in a warehouse copy; persons and contacts are made up."""

import io
from contextlib import redirect_stdout

from feedloom.operators.pseudonyms import anonymize

ROWS = [
    (1, "Ada Lint", "A@x.example, b@x.example,,a@x.example ", "0123 (4)", "Ask ADA LINT or a@x.example at 0123 (4), not Ada Linter."),
    (2, " Ada Lint ", "b@X.example", None, None),
    (3, "ada lint", "  ", "", "Ada Lint"),
    (4, None, None, "9,9", "9 people, 99 jobs"),
]
SCHEMA = "id long, advertiser_contact_person string, advertiser_email string, advertiser_phone string, full_text string"


def test_equal_contacts_get_equal_names_and_texts_are_masked(spark):
    copy = anonymize(spark.createDataFrame(ROWS, SCHEMA), b"first secret", ["full_text"])
    one, two, three, four = copy.orderBy("id").collect()
    assert one.advertiser_contact_person == two.advertiser_contact_person != three.advertiser_contact_person
    a, b, empty, again = one.advertiser_email.split(",")
    assert a == again != b == two.advertiser_email and empty == ""
    assert (three.advertiser_email, three.advertiser_phone, two.advertiser_phone) == ("", "", None)
    assert (four.advertiser_contact_person, four.advertiser_email) == (None, None)
    assert one.full_text == f"Ask {one.advertiser_contact_person} or {a} at {one.advertiser_phone}, not Ada Linter."
    nine = four.advertiser_phone.split(",")[0]
    assert four.full_text == f"{nine} people, 99 jobs" and two.full_text is None
    other = anonymize(spark.createDataFrame(ROWS, SCHEMA), b"second secret", []).orderBy("id").first()
    assert other.advertiser_email != one.advertiser_email and other.full_text == ROWS[0][4]
    with redirect_stdout(io.StringIO()) as plan:
        copy.explain("extended")
    assert "secret" not in plan.getvalue()
