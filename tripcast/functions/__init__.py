"""Column expressions shared by the operators: tags, dates, flags and model terms."""

from tripcast.functions.columns import (
    accepted,
    blank_tag,
    calendar_date,
    contains_marker,
    date_param,
    day_flag,
    days_between,
    run_date,
    six_digit_code,
    trim_tag,
)
from tripcast.functions.dates import ISO_FORMAT, US_FORMAT, day_marks, lag_date, lag_text
from tripcast.functions.model import (
    INLINE_MODEL,
    STANDARD_MODEL,
    LogisticModel,
    inline_density_ratio,
    stale_flag,
)

__all__ = [
    "ISO_FORMAT",
    "INLINE_MODEL",
    "STANDARD_MODEL",
    "US_FORMAT",
    "LogisticModel",
    "accepted",
    "blank_tag",
    "calendar_date",
    "contains_marker",
    "date_param",
    "day_flag",
    "day_marks",
    "days_between",
    "inline_density_ratio",
    "lag_date",
    "lag_text",
    "run_date",
    "six_digit_code",
    "stale_flag",
    "trim_tag",
]
