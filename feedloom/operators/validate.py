"""Contract checks: widths of text columns and ranges of 32-bit integer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.contract import INT_MAX, INT_MIN, KEY_COLUMN, Contract
from feedloom.functions.columns import quote

VIOLATIONS = "_violations"


def violation_checks(columns: set[str], contract: Contract) -> list[str]:
    """SQL for one nullable ``struct(column_name, reason, value)`` per checkable column."""
    checks = []
    for spec in contract.payload:
        if spec.name not in columns:
            continue
        col = quote(spec.name)
        text = f"CAST({col} AS STRING)"
        if spec.target_type == "varchar" and spec.max_length is not None:
            bad, reason = f"length({text}) > {spec.max_length}", "too_long"
        elif spec.target_type == "int":
            bad, reason = f"({col} < {INT_MIN} OR {col} > {INT_MAX})", "out_of_range"
        else:
            continue
        checks.append(
            f"CASE WHEN {bad} THEN named_struct('column_name', '{spec.name}', "
            f"'reason', '{reason}', 'value', {text}) END"
        )
    return checks


def tag_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Adds ``_violations``: the (possibly empty) list of contract breaches of each row."""
    checks = violation_checks(set(df.columns), contract)
    tags = f"array_compact(array({', '.join(checks)}))" if checks else "array()"
    return df.selectExpr("*", f"{tags} AS {VIOLATIONS}")


def check_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Splits rows into ``(valid, rejected)``.

    ``valid`` keeps the input columns of rows with no breach. ``rejected`` has one row
    per breach: ``posting_id, column_name, reason, value``. Tag once and materialize
    the tagged rows when both halves are written.
    """
    tagged = tag_violations(df, contract)
    valid = tagged.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    return valid, violations_of(tagged)


def violations_of(tagged: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """One row per breach of rows tagged by :func:`tag_violations`.

    The outer generator keeps the optimizer from copying the whole check expression
    into pushed-down filters; rows without a breach drop out after it.
    """
    return (
        tagged.select(F.col(key), F.inline_outer(VIOLATIONS))
        .where(F.col("column_name").isNotNull())
    )


def cast_to_target(df: DataFrame, contract: Contract) -> DataFrame:
    """Casts the payload columns to the warehouse types; other columns pass in front."""
    payload = set(contract.payload_names)
    present = set(df.columns)
    extra = [quote(c) for c in df.columns if c not in payload]
    cols = [
        f"CAST({quote(s.name)} AS {s.spark_target_type.simpleString()}) AS {quote(s.name)}"
        for s in contract.payload
        if s.name in present
    ]
    return df.selectExpr(*extra, *cols)
