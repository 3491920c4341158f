"""Lag dates, the two text forms of a date the jobs write, and sets of dates as bits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a date: the grid job writes US order, the cohort job ISO order.
US_FORMAT = "MM/dd/yyyy"
ISO_FORMAT = "yyyy-MM-dd"


def lag_date(anchor: str | Column, k: int | Column) -> Column:
    """The date ``k`` days before ``anchor`` (a date column)."""
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    return F.date_sub(a, k) if isinstance(k, int) else F.date_add(a, -k)


def lag_text(anchor: str | Column, k: int | Column, fmt: str) -> Column:
    """``lag_date`` rendered with ``fmt`` (``US_FORMAT`` or ``ISO_FORMAT``)."""
    return F.date_format(lag_date(anchor, k), fmt)


def day_marks(day: Column, first: dt.date, last: dt.date) -> list[Column]:
    """Aggregates that mark which dates of ``first..last`` occur, one bit for each, 64 to a number."""
    at = F.datediff(day, F.lit(first))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)
    words = range((last - first).days // 64 + 1)
    return [F.coalesce(F.bit_or(F.when((day <= F.lit(last)) & (at >= 0) & (F.floor(at / 64) == w), bit)), F.lit(0).cast("long")) for w in words]
