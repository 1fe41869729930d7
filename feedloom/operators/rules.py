"""The contract's column rules, applied as one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.contract import ColumnSpec, Contract
from feedloom.functions import columns as rules
from feedloom.functions.columns import quote
from feedloom.operators.changes import dedup_latest, sort_by_date

STRING_RULES = ("identifier", "code", "join_list", "first_items", "clip")


def rule_sql(spec: ColumnSpec, x: str) -> str:
    """The cleaned value of raw expression ``x`` under the column's contract rule."""
    rule = spec.rule
    if rule == "identifier":
        return rules.identifier_sql(x)
    if rule == "integer":
        return rules.integer_sql(x)
    if rule == "date":
        return rules.date_sql(x)
    if rule == "code":
        return rules.code_sql(x)
    if rule == "integer_code":
        return rules.code_int_sql(x)
    if rule == "join_list":
        return rules.join_list_sql(x)
    if rule == "first_items":
        return x if spec.rule_arg is None else rules.first_items_sql(x, spec.rule_arg)
    if rule == "clip":
        return x if spec.width is None else rules.clip_sql(x, spec.width)
    if rule in ("pass", "generated"):
        return x
    raise ValueError(f"unknown column rule {rule!r} for {spec.name}")


def yields_string(spec: ColumnSpec) -> bool:
    return spec.rule in STRING_RULES or (spec.rule == "pass" and spec.effective_raw_type == "string")


def raw_sql(columns: set[str], spec: ColumnSpec) -> str:
    """The raw column, or a typed NULL when the input lacks it."""
    if spec.name in columns:
        return quote(spec.name)
    return f"CAST(NULL AS {spec.spark_raw_type.simpleString()})"


def clean_sql(columns: set[str], spec: ColumnSpec, blanks: bool = True) -> str:
    """The rule, then the blank rule for text outputs, aliased to the column name."""
    expr = rule_sql(spec, raw_sql(columns, spec))
    if blanks and yields_string(spec):
        expr = rules.blank_to_null_sql(expr)
    return f"{expr} AS {quote(spec.name)}"


def apply_column_rules(
    df: DataFrame, contract: Contract, keep: tuple[str, ...] = (), blanks: bool = True
) -> DataFrame:
    """Projects raw records to the contract's payload columns, in contract order.

    Fields the contract does not declare are dropped; ``keep`` names extra input
    columns to carry along in front. With ``blanks`` the empty string becomes NULL
    in every text column.
    """
    present = set(df.columns)
    exprs = [quote(k) for k in keep] + [clean_sql(present, s, blanks) for s in contract.payload]
    return df.selectExpr(*exprs)


def normalize_postings(df: DataFrame, contract: Contract, sort: bool = True) -> DataFrame:
    """One cleaned row per posting key: latest version, the column rules, blanks to NULL.

    NULL keys form one group. With ``sort`` the rows come ordered by date, NULLs first.
    """
    clean = apply_column_rules(dedup_latest(df), contract)
    return sort_by_date(clean) if sort else clean
