"""Scalar column rules.

Each rule is a Spark SQL expression template over one input expression, so a whole
contract of rules becomes a single ``selectExpr`` that Catalyst compiles into one
generated projection. The ``Column`` helpers take a column name (or any SQL
expression text) and return the rule as a Column.

Every conversion goes through a ``try_`` form or a regular-expression guard, so the
rules behave the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that the integer rule accepts: optional sign, digits, an optional fraction;
# at least one digit somewhere; blanks around are ignored.
INTEGER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
SIGN_AND_DIGITS = r"^\s*([+-]?)(\d*)"

# Text that the date rule accepts: yyyy, yyyy-m or yyyy-m-d, optionally followed by
# 'T' or a space and anything (a time part, which is dropped).
DATE_TEXT = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*$"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal: backslashes are kept as written."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + text + "'"


def _expr(col: str) -> str:
    """A bare column name is quoted; anything else is taken as SQL expression text."""
    return quote(col) if col.replace("_", "").isalnum() else col


def identifier_sql(x: str) -> str:
    return f"CAST({x} AS STRING)"


def integer_sql(x: str, target: str = "BIGINT") -> str:
    text = f"CAST({x} AS STRING)"
    return (
        f"CASE WHEN {text} RLIKE {sql_string(INTEGER_TEXT)} THEN TRY_CAST(CONCAT("
        f"regexp_extract({text}, {sql_string(SIGN_AND_DIGITS)}, 1), '0', "
        f"regexp_extract({text}, {sql_string(SIGN_AND_DIGITS)}, 2)) AS {target}) END"
    )


def date_sql(x: str) -> str:
    text = f"CAST({x} AS STRING)"
    pat = sql_string(DATE_TEXT)
    month = f"regexp_extract({text}, {pat}, 2)"
    day = f"regexp_extract({text}, {pat}, 3)"
    iso = (
        f"CONCAT(regexp_extract({text}, {pat}, 1), '-', "
        f"lpad(CASE WHEN {month} = '' THEN '1' ELSE {month} END, 2, '0'), '-', "
        f"lpad(CASE WHEN {day} = '' THEN '1' ELSE {day} END, 2, '0'))"
    )
    return f"CASE WHEN {text} RLIKE {pat} THEN try_to_date({iso}, 'yyyy-MM-dd') END"


def code_sql(x: str) -> str:
    return f"CAST({x}.value AS STRING)"


def code_int_sql(x: str) -> str:
    return integer_sql(f"{x}.value", "INT")


def join_list_sql(x: str, sep: str = ",") -> str:
    return f"concat_ws({sql_string(sep)}, {x}.value)"


def first_items_sql(x: str, n: int, sep: str = ",") -> str:
    return f"substring_index(CAST({x} AS STRING), {sql_string(sep)}, {int(n)})"


def clip_sql(x: str, width: int) -> str:
    return f"substring(CAST({x} AS STRING), 1, {int(width)})"


def blank_to_null_sql(x: str) -> str:
    return f"nullif({x}, '')"


def to_identifier(col: str) -> Column:
    """An identifier as text."""
    return F.expr(identifier_sql(_expr(col)))


def to_integer(col: str, target: str = "bigint") -> Column:
    """Lenient integer: the integer part of a decimal number written as text.

    ``' 42 '`` gives 42, ``'-12.7'`` gives -12 and ``'.5'`` gives 0. Anything else,
    such as ``'n/a'``, ``'1,000'``, ``'1e3'`` or a value beyond the target type, gives NULL.
    """
    return F.expr(integer_sql(_expr(col), target.upper()))


def to_calendar_date(col: str) -> Column:
    """Lenient date: ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` with missing parts set to 1.

    A trailing time part is dropped. Impossible days and any other text give NULL.
    """
    return F.expr(date_sql(_expr(col)))


def code_value(col: str) -> Column:
    """The ``value`` of a coded attribute, as text; a NULL struct gives NULL."""
    return F.expr(code_sql(_expr(col)))


def code_value_int(col: str) -> Column:
    """The ``value`` of a coded attribute read by the integer rule, as a 32-bit int."""
    return F.expr(code_int_sql(_expr(col)))


def join_code_list(col: str, sep: str = ",") -> Column:
    """Joins the ``value`` of every item of a coded list, in order, skipping NULLs.

    A NULL or empty list gives ``''`` (which the blank rule later turns into NULL).
    """
    return F.expr(join_list_sql(_expr(col), sep))


def cap_delimited_list(col: str, n: int, sep: str = ",") -> Column:
    """Keeps the first ``n`` ``sep``-separated items unchanged; empty items count."""
    return F.expr(first_items_sql(_expr(col), n, sep))


def clip_string(col: str, width: int) -> Column:
    """Keeps the first ``width`` characters (code points, not bytes)."""
    return F.expr(clip_sql(_expr(col), width))


def blank_to_null(col: str) -> Column:
    """Turns the empty string into NULL; blanks and other text stay."""
    return F.expr(blank_to_null_sql(_expr(col)))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Applies :func:`blank_to_null` to every top-level string column in one projection.

    Nested strings and strings made only of blanks are left alone.
    """
    return df.selectExpr(
        *[
            f"{blank_to_null_sql(quote(f.name))} AS {quote(f.name)}"
            if isinstance(f.dataType, T.StringType)
            else quote(f.name)
            for f in df.schema.fields
        ]
    )
