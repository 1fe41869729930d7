"""Column functions: the scalar rules that clean one raw feed value."""

from feedloom.functions.columns import (
    blank_to_null,
    blanks_to_null,
    cap_delimited_list,
    clip_string,
    code_value,
    code_value_int,
    join_code_list,
    to_calendar_date,
    to_identifier,
    to_integer,
)
from feedloom.functions.dates import lookback_window, lookback_window_columns

__all__ = [
    "blank_to_null",
    "blanks_to_null",
    "cap_delimited_list",
    "clip_string",
    "code_value",
    "code_value_int",
    "join_code_list",
    "lookback_window",
    "lookback_window_columns",
    "to_calendar_date",
    "to_identifier",
    "to_integer",
]
