"""Travel flags, discounts and history features, each as of an anchor date.

Trips are first reduced to one row per tag and day (and exit plaza where the
feature is per plaza). That aggregation runs map-side before any shuffle, so
a fleet tag with millions of trips contributes at most one row per day and
plaza to every later join, and the history joins grow with tag-days rather
than with trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import contains_marker, day_flag, day_marks, days_between, run_date
from tripcast.operators.temporal import GAP, gap

DAILY_PASS_MARKER = "Daily"
#: Start of the names of the columns in which :func:`trip_totals` marks days.
DAYS_MARKED = "days_"


def _in_dates(col: str, start: dt.date | None, end: dt.date | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return cond


def plaza_days(trips: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per (exit plaza, tag, trip date) with the trip count and discount total.

    ``discount_total`` is the exact sum of ``discount_amount`` (NULLs ignored,
    reversals included; NULL when all are NULL). ``start``/``end`` bound the
    trip dates read, which prunes a date-partitioned trips table.
    """
    t = trips.where(F.col("exit_plaza_id").isNotNull() & _in_dates("trip_date", start, end))
    return t.groupBy(F.col("exit_plaza_id").alias("plaza_id"), "tag_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("discount_amount").alias("discount_total"),
        day_flag(F.col("discount_amount") > 0).alias("discounted"),
    )


def tag_days(
    trips: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    marker: str = DAILY_PASS_MARKER,
) -> DataFrame:
    """One row per (tag, trip date) at any plaza: trip count and a daily-pass flag."""
    t = trips.where(_in_dates("trip_date", start, end))
    return t.groupBy("tag_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        day_flag(contains_marker("reason_desc", marker)).alias("daily_pass"),
    )


def trip_totals(
    trips: DataFrame, start: dt.date, end: dt.date, by: tuple[str, ...] = (), marker: str = DAILY_PASS_MARKER
) -> DataFrame:
    """Trips dated ``start .. end`` reduced to one row per (tag, exit plaza) and the columns ``by``.

    It has all that history and discount features look at: the number of
    trips, the days they were on (a bit for each), the first and the last of
    these, and whether one had a discount or a daily pass.
    """
    t = trips.where(_in_dates("trip_date", start, end))
    return t.groupBy("tag_id", F.col("exit_plaza_id").alias("plaza_id"), *by).agg(
        F.count(F.lit(1)).alias("trips"),
        *[m.alias(f"{DAYS_MARKED}{i}") for i, m in enumerate(day_marks(F.col("trip_date"), start, max(start, end)))],
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        day_flag(F.col("discount_amount") > 0).alias("discounted"),
        day_flag(contains_marker("reason_desc", marker)).alias("daily_pass"),
    )


def _days_in(totals: DataFrame):
    """Number of distinct days marked in a group of :func:`trip_totals`."""
    marks = [F.bit_count(F.bit_or(c)) for c in totals.columns if c.startswith(DAYS_MARKED)]
    return sum(marks[1:], marks[0]).cast("long")


def _window_bounds(window: tuple | None, days: int) -> tuple[dt.date | None, dt.date | None]:
    if window is None:
        return None, None
    w1, w2 = run_date(window[0], "window start"), run_date(window[1], "window end")
    return w1 - dt.timedelta(days=days), w2 - dt.timedelta(days=1)


def cohort_week(trips: DataFrame, cohort: DataFrame, days: int = 7, window: tuple | None = None) -> DataFrame:
    """Plaza-days of each cohort row's tag at the cohort row's plaza, ``anchor - days .. anchor - 1``.

    ``window`` (the performance window) bounds the dates read: anchors lie in
    it, so only ``W1 - days .. W2 - 1`` can matter.
    """
    start, end = _window_bounds(window, days)
    pd_ = plaza_days(trips, start, end)
    c = cohort.select("plaza_id", "tag_id", "anchor_date")
    return pd_.join(c, ["plaza_id", "tag_id"]).withColumn(GAP, gap()).where(F.col(GAP).between(1, days))


def travel_flags(trips: DataFrame, cohort: DataFrame, days: int = 7, window: tuple | None = None) -> DataFrame:
    """Per cohort row, ``travelled_k = 1`` if the tag exited at the row's plaza on ``anchor - k``.

    Newest first (slot 1 is the day before the anchor). Every cohort row
    appears, with zeros when it did not travel that week.
    """
    week = cohort_week(trips, cohort, days, window)
    flags = week.groupBy("plaza_id", "tag_id").agg(
        *[day_flag(F.col(GAP) == k).alias(f"travelled_{k}") for k in range(1, days + 1)]
    )
    out = cohort.select("plaza_id", "tag_id", "anchor_date").join(flags, ["plaza_id", "tag_id"], "left")
    return out.fillna(0, subset=[f"travelled_{k}" for k in range(1, days + 1)])


def daily_discounts(trips: DataFrame, cohort: DataFrame, days: int = 7, window: tuple | None = None) -> DataFrame:
    """Discount total per cohort tag and travel day in ``anchor - days .. anchor - 1``, at the row's plaza."""
    return cohort_week(trips, cohort, days, window).select(
        "plaza_id", "tag_id", "trip_date", "discount_total"
    )


def week_features(trips: DataFrame, cohort: DataFrame, days: int = 7, window: tuple | None = None) -> DataFrame:
    """:func:`travel_flags` and :func:`recent_discount` of every cohort row from one aggregation."""
    week = cohort_week(trips, cohort, days, window)
    flags = week.groupBy("plaza_id", "tag_id").agg(
        *[day_flag(F.col(GAP) == k).alias(f"travelled_{k}") for k in range(1, days + 1)],
        F.max_by("discount_total", "trip_date").alias("_d"),
    )
    out = cohort.select("plaza_id", "tag_id", "anchor_date").join(flags, ["plaza_id", "tag_id"], "left")
    return out.select(
        "plaza_id",
        "tag_id",
        "anchor_date",
        *[F.coalesce(F.col(f"travelled_{k}"), F.lit(0)).alias(f"travelled_{k}") for k in range(1, days + 1)],
        F.coalesce(F.col("_d").cast("double"), F.lit(0.0)).alias("discount"),
    )


def recent_discount(daily: DataFrame, cohort: DataFrame) -> DataFrame:
    """The discount total of each cohort row's latest travel day as a double; 0 when none or NULL."""
    latest = daily.groupBy("plaza_id", "tag_id").agg(
        F.max_by("discount_total", "trip_date").alias("_d")
    )
    out = cohort.select("plaza_id", "tag_id").join(latest, ["plaza_id", "tag_id"], "left")
    return out.select("plaza_id", "tag_id", F.coalesce(F.col("_d").cast("double"), F.lit(0.0)).alias("discount"))


def travel_calendar(trips: DataFrame, cohort: DataFrame, days: int = 7, window: tuple | None = None) -> DataFrame:
    """Exactly ``days`` rows per cohort row: ``lag``, ``travel_date = anchor - lag``, ``travelled`` 0/1."""
    start, end = _window_bounds(window, days)
    seen = plaza_days(trips, start, end).select(
        "plaza_id", "tag_id", F.col("trip_date").alias("travel_date"), F.lit(1).alias("travelled")
    )
    slots = cohort.select("plaza_id", "tag_id", "anchor_date").withColumn(
        "lag", F.explode(F.sequence(F.lit(1), F.lit(days)))
    ).withColumn("travel_date", F.date_sub("anchor_date", F.col("lag")))
    out = slots.join(seen, ["plaza_id", "tag_id", "travel_date"], "left")
    return out.select(
        "plaza_id",
        "tag_id",
        F.col("lag").cast("int").alias("lag"),
        "travel_date",
        F.coalesce("travelled", F.lit(0)).cast("int").alias("travelled"),
    )


HISTORY_COLUMNS = ["unique_days", "trip_count", "min_days", "max_days", "span_days", "daily_pass"]


def _history_aggregates(anchor) -> list:
    last, first = F.max("trip_date"), F.min("trip_date")
    return [
        F.count(F.lit(1)).cast("long").alias("unique_days"),
        F.sum("trips").cast("long").alias("trip_count"),
        days_between(anchor, last).cast("int").alias("min_days"),
        days_between(anchor, first).cast("int").alias("max_days"),
        days_between(last, first).cast("int").alias("span_days"),
        F.max("daily_pass").cast("int").alias("daily_pass"),
        first.alias("first_date"),
        last.alias("last_date"),
    ]


def history_features(
    trips: DataFrame,
    cohort: DataFrame,
    history_start: dt.date | str,
    window: tuple | None = None,
    marker: str = DAILY_PASS_MARKER,
) -> DataFrame:
    """History features per (tag, anchor) over trips at any plaza dated ``history_start .. anchor - 1``.

    ``unique_days`` distinct dates, ``trip_count`` trips, ``min_days`` and
    ``max_days`` days from the last and first date to the anchor,
    ``span_days`` their difference, ``daily_pass`` 1 if any reason contains
    ``marker`` (case-sensitive). Only (tag, anchor) pairs with history appear.
    """
    h = run_date(history_start, "history start")
    end = run_date(window[1]) - dt.timedelta(days=1) if window else None
    days = tag_days(trips, h, end, marker)
    anchors = cohort.select("tag_id", "anchor_date").distinct()
    joined = days.join(anchors, "tag_id").where(F.col("trip_date") < F.col("anchor_date"))
    return joined.groupBy("tag_id", "anchor_date").agg(*_history_aggregates(F.col("anchor_date")))


def fill_missing_features(cohort: DataFrame, history: DataFrame) -> DataFrame:
    """History features for every cohort row; all six are 0 for a tag without history."""
    out = cohort.join(history.select("tag_id", "anchor_date", *HISTORY_COLUMNS), ["tag_id", "anchor_date"], "left")
    return out.fillna(0, subset=HISTORY_COLUMNS)


def history_stats(
    trips: DataFrame,
    history_start: dt.date | str,
    as_of: dt.date | str,
    marker: str = DAILY_PASS_MARKER,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Per tag with a trip dated ``history_start .. as_of - 1``: the history features as of ``as_of``.

    Columns ``tag_id`` and :data:`HISTORY_COLUMNS`, plus ``first_date`` and
    ``last_date``. One aggregation to tags and plazas and one to tags, both combined
    map-side, so a heavy tag never concentrates raw trips in one task. ``totals``
    may pass in the :func:`trip_totals` of these dates already computed.
    """
    h, d = run_date(history_start, "history start"), run_date(as_of)
    if totals is None:
        totals = trip_totals(trips, h, d - dt.timedelta(days=1), marker=marker)
    last, first = F.max("last_date"), F.min("first_date")
    return totals.groupBy("tag_id").agg(
        _days_in(totals).alias("unique_days"),
        F.sum("trips").cast("long").alias("trip_count"),
        days_between(F.lit(d), last).cast("int").alias("min_days"),
        days_between(F.lit(d), first).cast("int").alias("max_days"),
        days_between(last, first).cast("int").alias("span_days"),
        F.max("daily_pass").cast("int").alias("daily_pass"),
        first.alias("first_date"),
        last.alias("last_date"),
    )


def plaza_discount_flag(
    trips: DataFrame, history_start: dt.date | str, as_of: dt.date | str, totals: DataFrame | None = None
) -> DataFrame:
    """Per (tag, exit plaza) over ``history_start .. as_of - 1``: any positive discount, trips and days.

    ``totals`` may pass in the :func:`trip_totals` of these dates already computed.
    """
    h, d = run_date(history_start, "history start"), run_date(as_of)
    if totals is None:
        totals = trip_totals(trips, h, d - dt.timedelta(days=1))
    return totals.where(F.col("plaza_id").isNotNull()).groupBy("tag_id", "plaza_id").agg(
        F.max("discounted").cast("int").alias("discount_applied"),
        F.sum("trips").cast("long").alias("trip_count"),
        _days_in(totals).alias("day_count"),
    )


def plaza_travel_flags(trips: DataFrame, as_of: dt.date | str, days: int = 7, time_col: str = "posted_ts") -> DataFrame:
    """Per (tag, exit plaza) with a trip dated ``as_of - days .. as_of`` by ``time_col``: day flags, oldest first.

    ``travelled_k = 1`` if the pair has a trip on ``as_of - days - 1 + k``; a
    pair seen only on ``as_of`` gets all zeros. Plaza codes are exact text.
    """
    d = run_date(as_of)
    day = F.to_date(F.col(time_col))
    t = trips.where(F.col("exit_plaza_id").isNotNull()).withColumn("_day", day).where(
        F.col("_day").between(F.lit(d - dt.timedelta(days=days)), F.lit(d))
    )
    return t.groupBy("tag_id", F.col("exit_plaza_id").alias("plaza_id")).agg(
        *[
            day_flag(F.col("_day") == F.lit(d - dt.timedelta(days=days + 1 - k))).alias(f"travelled_{k}")
            for k in range(1, days + 1)
        ]
    )


def daily_pass_by_tag(trips: DataFrame, history_start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Per tag with history before ``as_of``: 1 if any reason contains 'Daily' (case-sensitive)."""
    return history_stats(trips, history_start, as_of).select("tag_id", "daily_pass")


__all__ = [
    "DAILY_PASS_MARKER",
    "HISTORY_COLUMNS",
    "cohort_week",
    "daily_discounts",
    "daily_pass_by_tag",
    "fill_missing_features",
    "history_features",
    "history_stats",
    "plaza_days",
    "plaza_discount_flag",
    "plaza_travel_flags",
    "recent_discount",
    "tag_days",
    "travel_calendar",
    "travel_flags",
    "trip_totals",
    "week_features",
]
