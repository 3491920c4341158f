"""Point-in-time joins of trips to each cohort tag's own anchor date.

Every join is an equi join on the tag (and plaza, for per-plaza cohorts)
with a residual condition on ``gap = anchor_date - trip_date``; none pairs
rows without a key. A tag that carries a large share of all trips lands in
one join partition; adaptive execution splits such skewed partitions at run
time, and the feature operators in :mod:`tripcast.operators.features`
aggregate trips to tag-days before joining so the join input is bounded
per tag by the number of days, not trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import date_param, days_between, run_date
from tripcast.operators.trips import EXIT, filter_trips

GAP = "gap"


def within_window(trips: DataFrame, window: tuple | None, before: int = 0, after: int = 0) -> DataFrame:
    """Trips that can reach a cohort anchored in ``window``: dated ``W1 - before .. W2 - after``.

    Anchors always lie in the performance window, so a trip outside these
    bounds can never meet its tag's anchor. Filtering before the join keeps
    such trips out of the shuffle, and on a table with ``trip_date`` the
    bounds reach the scan. ``before=None`` leaves the start open.
    """
    if window is None:
        return trips
    w1, w2 = run_date(window[0], "window start"), run_date(window[1], "window end")
    cond = F.col("trip_date") <= F.lit(w2 - dt.timedelta(days=after))
    if before is not None:
        cond = cond & (F.col("trip_date") >= F.lit(w1 - dt.timedelta(days=before)))
    return trips.where(cond)


def gap() -> Column:
    """Whole days from the trip date to the anchor date."""
    return days_between("anchor_date", "trip_date")


def anchored(trips: DataFrame, cohort: DataFrame, by_plaza: bool = False, plaza_side: str = EXIT) -> DataFrame:
    """Trips of cohort tags with the tag's ``anchor_date`` and ``gap``.

    With ``by_plaza``, a trip joins the cohort row of the plaza it used on
    ``plaza_side``; otherwise the cohort must hold one row per tag.
    """
    keys = ["tag_id"]
    c = cohort.select("tag_id", "anchor_date", *(["plaza_id"] if by_plaza else []))
    t = trips
    if by_plaza:
        t = t.withColumn("plaza_id", F.col(f"{plaza_side}_plaza_id")).where(F.col("plaza_id").isNotNull())
        keys = ["plaza_id", "tag_id"]
    return t.join(c, keys).withColumn(GAP, gap())


def cohort_trips(trips: DataFrame, cohort: DataFrame, window: tuple | None = None) -> DataFrame:
    """Trips of cohort tags, at any plaza and with any code, dated on or before the tag's anchor.

    ``window``, the cohort's performance window, drops trips after it before the join.
    """
    return anchored(within_window(trips, window, before=None), cohort).where(F.col(GAP) >= 0)


def lookback_trips(
    trips: DataFrame,
    cohort: DataFrame,
    days: int | None = 7,
    since: dt.date | str | None = None,
    window: tuple | None = None,
) -> DataFrame:
    """Each cohort tag's trips in ``anchor - days .. anchor - 1``, or ``since .. anchor - 1``.

    Exactly one of ``days`` and ``since`` applies; a trip on or after the
    anchor never appears, so ``gap`` is at least 1. ``window``, the cohort's
    performance window, bounds the trips read before the join.
    """
    if (days is None) == (since is None):
        raise ValueError("give either days or since")
    t = within_window(trips, window, before=days, after=1)
    a = anchored(t, cohort).where(F.col(GAP) >= 1)
    if days is not None:
        return a.where(F.col(GAP) <= days)
    return a.where(F.col("trip_date") >= date_param(since, "history start"))


def latest_per_tag_day(trips: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (tag, trip date): the day's latest trip as the struct ``_last``, by ``(exit_ts, txn_id)``.

    A ``max_by`` aggregation that Spark combines in each task before the
    shuffle, so a tag holding a large share of all trips sends one row per
    task and day, never its trips, into the joins that follow.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct("exit_ts", "txn_id"))
    return trips.groupBy("tag_id", "trip_date").agg(best.alias("_last"))


def last_trip_before(
    trips: DataFrame, cohort: DataFrame, columns: list[str] | None = None, window: tuple | None = None
) -> DataFrame:
    """For each cohort tag, its last trip dated strictly before the anchor day.

    Last by ``exit_ts``, ties to the greater ``txn_id``; tags without one are
    absent. A backward as-of join: trips are first reduced to each tag's
    latest trip per day, then joined on the tag with a ``gap >= 1`` residual,
    and the latest of those days is kept per tag, again combined before the
    shuffle.
    """
    cols = columns or S.TXN_COLUMNS
    days = latest_per_tag_day(within_window(trips, window, before=None, after=1), cols)
    a = anchored(days, cohort).where(F.col(GAP) >= 1)
    best = F.max_by(F.col("_last"), F.struct("_last.exit_ts", "_last.txn_id"))
    return a.groupBy("tag_id", "anchor_date").agg(best.alias("_t")).select(
        "tag_id", "anchor_date", *[F.col(f"_t.{c}").alias(c) for c in cols if c != "tag_id"]
    )


def training_trips(trips: DataFrame, cohort: DataFrame, plaza: str, window: tuple | None = None) -> DataFrame:
    """Accepted trips exiting at ``plaza`` of cohort tags, dated on or before the tag's anchor."""
    acc = filter_trips(within_window(trips, window, before=None), plaza, EXIT, accepted_only=True)
    return anchored(acc, cohort).where(F.col(GAP) >= 0)


def split_at_anchor(trips: DataFrame, cohort: DataFrame, plaza: str, window: tuple | None = None) -> DataFrame:
    """Mark each accepted exit at ``plaza`` as ``observation`` (before the anchor day) or ``performance`` (on it)."""
    t = training_trips(trips, cohort, plaza, window)
    return t.withColumn(
        "part", F.when(F.col(GAP) >= 1, F.lit("observation")).when(F.col(GAP) == 0, F.lit("performance"))
    )


def lag_slices(
    trips: DataFrame, cohort: DataFrame, plaza: str, days: int = 7, window: tuple | None = None
) -> DataFrame:
    """Accepted exits at ``plaza`` on each of the ``days`` days before the anchor, with ``lag = gap``.

    One filter covers every slice, so each trip appears under its own lag only.
    """
    t = training_trips(within_window(trips, window, before=days, after=1), cohort, plaza)
    return t.where(F.col(GAP).between(1, days)).withColumn("lag", F.col(GAP).cast("int"))
