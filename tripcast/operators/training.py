"""Labelled training rows: the last accepted exit before the anchor, the anchor-day event and lag flags.

The per-tag labels are membership tests ("did this tag make an accepted exit
at the plaza on day X"). They are computed by whole-value joins on the tag,
never by substring tests on joined text, and all of them come out of a single
aggregation over the tag's anchored accepted trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import day_flag
from tripcast.operators.temporal import GAP, gap, latest_per_tag_day, within_window
from tripcast.operators.trips import EXIT, filter_trips
from tripcast.sources.tables import conform


def anchor_labels(
    trips: DataFrame, cohort: DataFrame, plaza: str, days: int = 7, window: tuple | None = None
) -> DataFrame:
    """Per cohort tag: ``event`` (accepted exit at ``plaza`` on the anchor day) and ``lag_1..lag_days``.

    Every cohort tag appears; flags are 0 where the tag made no such exit.
    The labels only ask on which days a tag exited, so the accepted exits are
    reduced to distinct (tag, day) pairs before the join to the cohort.
    """
    acc = filter_trips(within_window(trips, window, before=days), plaza, EXIT, accepted_only=True)
    exit_days = acc.select("tag_id", "trip_date").distinct()
    t = exit_days.join(cohort.select("tag_id", "anchor_date"), "tag_id").withColumn(GAP, gap())
    t = t.where(F.col(GAP).between(0, days))
    flags = t.groupBy("tag_id").agg(
        day_flag(F.col(GAP) == 0).alias("event"),
        *[day_flag(F.col(GAP) == k).alias(f"lag_{k}") for k in range(1, days + 1)],
    )
    labels = ["event", *[f"lag_{k}" for k in range(1, days + 1)]]
    out = cohort.select("tag_id", "anchor_date").join(flags, "tag_id", "left")
    return out.fillna(0, subset=labels)


def event_label(trips: DataFrame, cohort: DataFrame, plaza: str, window: tuple | None = None) -> DataFrame:
    """``event`` per cohort tag."""
    return anchor_labels(trips, cohort, plaza, window=window).select("tag_id", "anchor_date", "event")


def lag_labels(
    trips: DataFrame, cohort: DataFrame, plaza: str, days: int = 7, window: tuple | None = None
) -> DataFrame:
    """``lag_1..lag_days`` per cohort tag; each lag looks at its own day only."""
    return anchor_labels(trips, cohort, plaza, days, window).select(
        "tag_id", "anchor_date", *[f"lag_{k}" for k in range(1, days + 1)]
    )


def labelled_last_trips(
    trips: DataFrame,
    cohort: DataFrame,
    plaza: str,
    days: int = 7,
    window: tuple | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per cohort tag: its last accepted exit at ``plaza`` before the anchor, with ``event`` and lag flags.

    The accepted exits are first reduced to each tag's latest trip per day
    (combined before the shuffle, so a heavy tag contributes one row per
    day); the join to the cohort then carries tag-days, and one aggregation
    per tag takes the latest day before the anchor (``max_by`` on
    ``(exit_ts, txn_id)``) and every label. Tags without an earlier accepted
    exit at the plaza are absent. ``carry`` names cohort columns (such as
    ``window_start``) that key the rows and are kept in the output.
    """
    row_cols = S.TXN_COLUMNS[:12]
    acc = filter_trips(within_window(trips, window, before=None), plaza, EXIT, accepted_only=True)
    per_day = latest_per_tag_day(acc, row_cols)
    t = per_day.join(cohort.select("tag_id", "anchor_date", *carry), "tag_id").withColumn(GAP, gap())
    t = t.where(F.col(GAP) >= 0)
    before = F.col(GAP) >= 1
    last = F.max_by(F.col("_last"), F.when(before, F.struct("_last.exit_ts", "_last.txn_id")))
    agg = t.groupBy("tag_id", "anchor_date", *carry).agg(
        last.alias("_best"),
        day_flag(F.col(GAP) == 0).alias("event"),
        *[day_flag(F.col(GAP) == k).alias(f"lag_{k}") for k in range(1, days + 1)],
    )
    agg = agg.where(F.col("_best").isNotNull())
    return agg.select(
        *carry,
        *[F.col(f"_best.{c}").alias(c) for c in row_cols],
        "event",
        "anchor_date",
        *[f"lag_{k}" for k in range(1, days + 1)],
    )


def conform_training_rows(df: DataFrame) -> DataFrame:
    """Project rows onto the fixed training schema by name: its order, its types, nothing else."""
    return conform(df, S.TRAINING_ROWS)
