"""Keyed pseudonyms for contact details: unreadable, but equal for equal values.

A pseudonym is an HMAC-SHA-256 of the value. Without the secret nobody can compute it, so nobody
can confirm a guess. The secret travels to the executors inside the function that uses it. It is
never a literal of the query, which would show in plans and event logs.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Contact columns: whether they hold a comma-separated list, and whether case counts.
CONTACTS = {
    "advertiser_contact_person": (False, True),
    "advertiser_email": (True, False),
    "advertiser_phone": (True, True),
}
_PATTERN_SIGNS = r"([\\\[\](){}.*+?^$|])"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def keyed_names(secret: bytes, column: str):
    """A function of a list column: the pseudonym of each item, '' for an empty one."""

    @arrow_udf("array<string>")
    def pseudonyms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, str] = {"": ""}
        for lists in batches:
            if len(known) > 100_000:
                known = {"": ""}
            named = []
            for items in lists.to_pylist():
                for item in items or ():
                    if item not in known:
                        value = f"{column}\0{item}".encode("utf-8", "surrogatepass")
                        known[item] = "p" + hmac.new(secret, value, "sha256").hexdigest()[:40]
                named.append(None if items is None else [known[i] for i in items])
            yield pa.array(named, pa.list_(pa.string()))

    return pseudonyms


def _items(column: str) -> Column:
    """The values of a contact column without surrounding spaces; e-mails with A-Z in lower case."""
    is_list, case_counts = CONTACTS[column]
    text = F.col(column) if case_counts else F.translate(column, _UPPER, _LOWER)
    return F.transform(F.split(text, ",", -1) if is_list else F.when(text.isNotNull(), F.array(text)), lambda item: F.trim(item))


def _masked(text: Column, items: Column, names: Column) -> Column:
    """The text with every whole occurrence of an item replaced by its pseudonym, in any case."""
    found = F.filter(F.arrays_zip(items.alias("item"), names.alias("name")), lambda p: p["item"] != "")
    # Longer items first, so that one that contains another is replaced as a whole.
    found = F.array_sort(found, lambda a, b: F.length(b["item"]) - F.length(a["item"]))
    literal = lambda item: F.regexp_replace(item, _PATTERN_SIGNS, r"\\$1")
    whole = lambda item: F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), literal(item), F.lit(r"(?![\p{L}\p{N}])"))
    return F.aggregate(F.coalesce(found, F.array()), text, lambda t, p: F.regexp_replace(t, whole(p["item"]), p["name"]))


def anonymize(postings: DataFrame, secret: bytes, texts: list[str]) -> DataFrame:
    """The postings with pseudonyms for contacts, also where a row's ``texts`` repeat its own contacts.

    Lists are replaced item by item. NULL stays NULL; empty values become ''. All other columns
    stay as they are.
    """
    listed = postings.select("*", *[_items(c).alias(f"_items_{c}") for c in CONTACTS])
    named = listed.select("*", *[keyed_names(secret, c)(f"_items_{c}").alias(f"_names_{c}") for c in CONTACTS])

    def column(name: str) -> Column:
        if name in CONTACTS:
            return F.array_join(f"_names_{name}", ",").alias(name)
        value = F.col(f"`{name}`")
        if name in texts:
            for contact in CONTACTS:
                value = _masked(value, F.col(f"_items_{contact}"), F.col(f"_names_{contact}"))
        return value.alias(name)

    return named.select(*[column(c) for c in postings.columns])
