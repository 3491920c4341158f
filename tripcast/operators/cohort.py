"""The labelled cohort of a plaza and performance window.

A tag belongs to the cohort of plaza P when it ever entered at P. It is
active (``in_window = 1``) when it entered at P during the window, and its
anchor is its last in-window entry date; otherwise it is lapsed and anchored
on the window start. Features are taken as of the anchor.

The whole cohort is one aggregation per tag (or per plaza and tag) with two
conditional maxima, so active and lapsed tags come from a single scan and a
single shuffle, and a NULL or blank tag can never remove other tags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import accepted, date_param, run_date
from tripcast.operators.trips import ENTRY, at_plaza


def entering_trips(trips: DataFrame, plaza: str | None) -> DataFrame:
    """Trips entering at ``plaza`` (exact text), or at any non-NULL plaza when ``plaza`` is None.

    The entry plaza becomes ``plaza_id``.
    """
    t = trips.where(F.col("entry_plaza_id").isNotNull())
    if plaza is not None:
        t = t.where(at_plaza(plaza, ENTRY))
    return t.withColumn("plaza_id", F.col("entry_plaza_id"))


def label_cohort(
    trips: DataFrame,
    plaza: str | None,
    window_start: dt.date | str,
    window_end: dt.date | str,
    accepted_negatives: bool = False,
) -> DataFrame:
    """One row per (plaza, tag) that entered at the plaza: ``recent_date``, ``in_window``, ``anchor_date``.

    Active tags: ``recent_date = anchor_date`` = last in-window entry date,
    whatever the response code. Lapsed tags: ``recent_date`` is the last
    entry date (possibly after the window), ``anchor_date`` the window start;
    with ``accepted_negatives`` only accepted entries qualify a lapsed tag.
    ``plaza=None`` labels the cohorts of every entry plaza in the same plan.
    """
    w1, w2 = date_param(window_start, "window start"), date_param(window_end, "window end")
    t = entering_trips(trips, plaza)
    qualifies = accepted() if accepted_negatives else F.lit(True)
    labelled = (
        t.groupBy("plaza_id", "tag_id")
        .agg(
            F.max(F.when(F.col("trip_date").between(w1, w2), F.col("trip_date"))).alias("_last_in"),
            F.max(F.when(qualifies, F.col("trip_date"))).alias("_last_any"),
        )
        .where(F.col("_last_in").isNotNull() | F.col("_last_any").isNotNull())
    )
    return labelled.select(
        "plaza_id",
        "tag_id",
        F.coalesce("_last_in", "_last_any").alias("recent_date"),
        F.when(F.col("_last_in").isNotNull(), 1).otherwise(0).cast("int").alias("in_window"),
        F.coalesce(F.col("_last_in"), w1).alias("anchor_date"),
    )


def label_cohort_windows(
    trips: DataFrame,
    plaza: str | None,
    windows: list[tuple[dt.date, dt.date]],
    accepted_negatives: bool = False,
) -> DataFrame:
    """:func:`label_cohort` for several performance windows from one grouping, with ``window_start``.

    Each (plaza, tag) is grouped once with one conditional maximum per window
    and one over all qualifying entries; the windows then become rows. One
    scan and one shuffle serve every window.
    """
    t = entering_trips(trips, plaza)
    qualifies = accepted() if accepted_negatives else F.lit(True)
    bounds = [(date_param(a, "window start"), date_param(b, "window end")) for a, b in windows]
    per_tag = t.groupBy("plaza_id", "tag_id").agg(
        *[
            F.max(F.when(F.col("trip_date").between(w1, w2), F.col("trip_date"))).alias(f"_in{i}")
            for i, (w1, w2) in enumerate(bounds)
        ],
        F.max(F.when(qualifies, F.col("trip_date"))).alias("_last_any"),
    )
    per_window = per_tag.select(
        "plaza_id",
        "tag_id",
        "_last_any",
        F.explode(
            F.array(*[F.struct(w1.alias("window_start"), F.col(f"_in{i}").alias("_last_in")) for i, (w1, _) in enumerate(bounds)])
        ).alias("_w"),
    ).select("plaza_id", "tag_id", "_last_any", "_w.window_start", "_w._last_in")
    labelled = per_window.where(F.col("_last_in").isNotNull() | F.col("_last_any").isNotNull())
    return labelled.select(
        "plaza_id",
        "tag_id",
        "window_start",
        F.coalesce("_last_in", "_last_any").alias("recent_date"),
        F.when(F.col("_last_in").isNotNull(), 1).otherwise(0).cast("int").alias("in_window"),
        F.coalesce(F.col("_last_in"), F.col("window_start")).alias("anchor_date"),
    )


def tag_reactivation(
    trips: DataFrame,
    plaza: str,
    window_start: dt.date | str,
    window_end: dt.date | str,
    days: int = 7,
    stale_after: int = 15,
) -> DataFrame:
    """Lapsed tags of a window and whether they came back to the plaza in the ``days`` after it.

    One row per tag that entered at ``plaza`` before the window but not in
    it; a tag first seen after the window cannot come back. ``last_before`` is its latest entry
    before the window, ``idle_days`` the days from it to the window start and
    ``stale`` whether that exceeds ``stale_after``; ``return_date`` is its
    first entry in ``W2 + 1 .. W2 + days`` and ``returned`` whether there is
    one; ``days_away`` runs from ``last_before`` to ``return_date``. A tag
    that did not return has a NULL ``return_date`` and ``days_away``. One grouping per tag, so the
    comparison of the stale flag with what happened costs a single pass.
    """
    w1, w2 = run_date(window_start, "window start"), run_date(window_end, "window end")
    n1, n2 = w2 + dt.timedelta(days=1), w2 + dt.timedelta(days=days)
    t = entering_trips(trips, plaza)
    per_tag = t.groupBy("tag_id").agg(
        F.max(F.when(F.col("trip_date").between(F.lit(w1), F.lit(w2)), F.col("trip_date"))).alias("_in"),
        F.max(F.when(F.col("trip_date") < F.lit(w1), F.col("trip_date"))).alias("last_before"),
        F.min(F.when(F.col("trip_date").between(F.lit(n1), F.lit(n2)), F.col("trip_date"))).alias("return_date"),
    )
    idle = F.datediff(F.lit(w1), F.col("last_before"))
    return per_tag.where(F.col("_in").isNull() & F.col("last_before").isNotNull()).select(
        "tag_id",
        "last_before",
        idle.cast("int").alias("idle_days"),
        F.when(idle > stale_after, 1).otherwise(0).cast("int").alias("stale"),
        F.when(F.col("return_date").isNotNull(), 1).otherwise(0).cast("int").alias("returned"),
        "return_date",
        F.datediff("return_date", "last_before").cast("int").alias("days_away"),
    )


def active_tags(trips: DataFrame, plaza: str, window_start: dt.date | str, window_end: dt.date | str) -> DataFrame:
    """Tags that entered at ``plaza`` in the window, with their last in-window date."""
    w1, w2 = date_param(window_start), date_param(window_end)
    return (
        entering_trips(trips, plaza)
        .where(F.col("trip_date").between(w1, w2))
        .groupBy("tag_id")
        .agg(F.max("trip_date").alias("recent_date"))
    )


def lapsed_tags(
    trips: DataFrame,
    plaza: str,
    window_start: dt.date | str,
    window_end: dt.date | str,
    accepted_negatives: bool = False,
) -> DataFrame:
    """Tags that entered at ``plaza`` but not in the window, with their last qualifying entry date."""
    cohort = label_cohort(trips, plaza, window_start, window_end, accepted_negatives)
    return cohort.where(F.col("in_window") == 0).select("tag_id", F.col("recent_date").alias("last_date"))


def anchor_dates(cohort: DataFrame, skip_latest: int = 0, keys: tuple[str, ...] = ("plaza_id",)) -> DataFrame:
    """Distinct anchor dates per plaza (or per ``keys``), newest first, less the newest ``skip_latest``.

    ``position`` ranks the remaining dates from 1 (newest). Anchors lie in the
    performance window, so each plaza has at most one date per window day and
    the ranking window is small whatever the data size.
    """
    if skip_latest < 0:
        raise ValueError("skip_latest must not be negative")
    w = Window.partitionBy(*keys).orderBy(F.col("anchor_date").desc())
    ranked = cohort.select(*keys, "anchor_date").distinct().withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") > skip_latest).select(
        *keys, "anchor_date", (F.col("_r") - skip_latest).cast("int").alias("position")
    )


def keep_anchors(cohort: DataFrame, anchors: DataFrame, keys: tuple[str, ...] = ("plaza_id",)) -> DataFrame:
    """Cohort rows whose anchor survived :func:`anchor_dates`."""
    on = [*keys, "anchor_date"]
    return cohort.join(anchors.select(*on), on, "left_semi")
