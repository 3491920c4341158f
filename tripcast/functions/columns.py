"""Small column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED_CODE = "A"


def trim_tag(col: str | Column = "tag_id") -> Column:
    """The tag with leading and trailing spaces removed; case and inner text kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def blank_tag(col: str | Column = "tag_id") -> Column:
    """True when the tag is NULL or empty after trimming spaces."""
    t = trim_tag(col)
    return t.isNull() | (t == F.lit(""))


def calendar_date(col: str | Column) -> Column:
    """Calendar date of a zone-less timestamp: 23:59:59.999999 stays on its day."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(
        F.col(later) if isinstance(later, str) else later,
        F.col(earlier) if isinstance(earlier, str) else earlier,
    )


def day_flag(condition: Column) -> Column:
    """Aggregate: 1 if any row of the group meets ``condition``, else 0."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("int")


def accepted(col: str = "response_code") -> Column:
    """Response code exactly ``'A'``; lower case and NULL are not accepted."""
    return F.coalesce(F.col(col) == F.lit(ACCEPTED_CODE), F.lit(False))


def contains_marker(col: str, marker: str) -> Column:
    """Case-sensitive substring test; a NULL text never matches."""
    return F.coalesce(F.col(col).contains(marker), F.lit(False))


def six_digit_code(col: str) -> Column:
    """True when the code is exactly six ASCII digits."""
    return F.coalesce(F.col(col).rlike(r"^[0-9]{6}$"), F.lit(False))


def run_date(value: str | dt.date | dt.datetime | None, name: str = "run date") -> dt.date:
    """A run date given as a date or ISO text; only the first ten characters count.

    ``2025-05-26T11:20:07.447+05:30`` gives 2025-05-26: the time and the offset
    never move the date. A missing value is an error.
    """
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"the {name} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def date_param(value: str | dt.date | dt.datetime | None, name: str = "date") -> Column:
    """A run-date parameter as a date literal."""
    return F.lit(run_date(value, name))
