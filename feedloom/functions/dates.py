"""The history window that the change check compares against."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_window(as_of: dt.date, days: int = 180) -> tuple[dt.date, dt.date]:
    """``(start, end)`` for a run on ``as_of``.

    ``end`` is the last day of the month before ``as_of``; ``start`` is the first day
    of the month that contains ``end - days``. Both ends are inclusive.
    """
    end = as_of.replace(day=1) - dt.timedelta(days=1)
    start = (end - dt.timedelta(days=days)).replace(day=1)
    return start, end


def lookback_window_columns(as_of: Column, days: int = 180) -> tuple[Column, Column]:
    """The same window as Column expressions, for a column of run dates."""
    end = F.date_sub(F.trunc(as_of, "MM"), 1)
    start = F.trunc(F.date_sub(end, days), "MM")
    return start, end
