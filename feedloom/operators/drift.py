"""Compares the fields and types of raw JSON lines with the contract's raw schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.contract import Contract
from feedloom.sources.feed import is_one_object, line_fields

#: Types that a field accepts besides its own: numbers keep their text in text fields.
ALSO_ACCEPTED = {"string": ("bigint", "double")}


def _is_code(schema: Column, value: Column) -> Column:
    """True for an object whose ``value`` is text, null or absent."""
    inner = F.try_variant_get(value, "$.value", "variant")
    return schema.startswith("OBJECT") & F.coalesce(F.is_variant_null(inner) | (F.schema_of_variant(inner) == "STRING"), F.lit(True))


def json_type(value: Column) -> Column:
    """The type of a non-null JSON value in the contract's terms, or object or array for other shapes."""
    schema = F.schema_of_variant(value)
    codes = F.forall(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda item: F.coalesce(F.is_variant_null(item) | _is_code(F.schema_of_variant(item), item), F.lit(True)),
    )
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "BIGINT", "bigint")
        .when(schema.startswith("ARRAY"), F.when(codes, "array<code>").otherwise("array"))
        .when(schema.startswith("OBJECT"), F.when(_is_code(schema, value), "code").otherwise("object"))
        .otherwise("double")
    )


def schema_drift(lines: DataFrame, contract: Contract) -> DataFrame:
    """One row per folder and field: what the folder's lines hold, and whether the contract takes it.

    ``lines`` has path and line; lines that are not one JSON object are left out. Every declared
    field has a row in each folder, and so has any other field with a value there. ``status`` is
    undeclared, missing (no value in the folder), changed (some values would be refused) or same.
    """
    placed = lines.select(F.regexp_extract("path", "^(.*/)?", 0).alias("folder"), "line")
    found = line_fields(placed, keep=("folder",)).where(F.col("value").isNotNull())
    counts = found.groupBy("folder", F.col("key").alias("field"), json_type(F.col("value")).alias("type")).agg(F.count("*").alias("n"))
    declared = {s.name: s.raw_type for s in contract.payload if s.raw_type}
    fields = F.explode(F.array(*[F.lit(n) for n in declared])).alias("field")
    grid = placed.where(is_one_object(F.col("line"))).select("folder").distinct().select("folder", fields)
    raw_types = F.create_map(*[F.lit(x) for pair in declared.items() for x in pair])
    accepted = F.col("type") == F.col("raw_type")
    for own, others in ALSO_ACCEPTED.items():
        accepted = accepted | ((F.col("raw_type") == own) & F.col("type").isin(*others))
    lines_, refused = F.col("lines"), F.col("refused_lines")
    return (
        grid.join(counts, ["folder", "field"], "full")
        .withColumn("raw_type", F.try_element_at(raw_types, F.col("field")))
        .groupBy("folder", "field", "raw_type")
        .agg(
            F.array_join(F.sort_array(F.collect_set("type")), ",").alias("found_types"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum(F.when(~accepted, F.col("n"))), F.lit(0)).alias("refused_lines"),
        )
        .withColumn(
            "status",
            F.when(F.col("raw_type").isNull(), "undeclared").when(lines_ == 0, "missing").when(refused > 0, "changed").otherwise("same"),
        )
    )
