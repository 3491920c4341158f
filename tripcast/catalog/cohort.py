"""Cohort jobs: labels, anchors and the trips taken relative to each tag's anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog import common as K
from tripcast.operators import cohort as C
from tripcast.operators import temporal as TP
from tripcast.operators.monitoring import cohort_label_counts as _label_counts

COHORT_COLUMNS = ["tag_id", "recent_date", "in_window", "anchor_date"]


def _cohort(spark, tables_dir, plaza, window, accepted_negatives=False):
    t = K.trips(spark, tables_dir)
    return t, C.label_cohort(t, plaza, window[0], window[1], accepted_negatives)


def active_tags(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Tags entering at the plaza in the window, with their last in-window date."""
    return C.active_tags(K.trips(spark, tables_dir), plaza, *window)


def lapsed_tags(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, accepted_negatives: bool = False
) -> DataFrame:
    """Tags that entered at the plaza but not in the window, with their last entry date."""
    return C.lapsed_tags(K.trips(spark, tables_dir), plaza, *window, accepted_negatives)


def label_cohort(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Every tag that entered at the plaza, labelled active or lapsed, with its anchor."""
    return _cohort(spark, tables_dir, plaza, window)[1].select(*COHORT_COLUMNS)


def label_cohort_accepted(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """The training cohort: lapsed tags qualify only through accepted entries."""
    return _cohort(spark, tables_dir, plaza, window, True)[1].select(*COHORT_COLUMNS)


def anchor_dates(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, skip_latest: int = 0
) -> DataFrame:
    """Distinct training-cohort anchors, newest first, less the newest ``skip_latest``."""
    cohort = _cohort(spark, tables_dir, plaza, window, True)[1]
    return C.anchor_dates(cohort, skip_latest).select("anchor_date", "position")


def cohort_trips(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Trips of cohort tags up to and including each tag's anchor date."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return TP.cohort_trips(t, cohort, window).select("txn_id", "tag_id", "exit_plaza_id", "exit_ts", "trip_date", "anchor_date")


def lookback_trips(
    spark: SparkSession,
    tables_dir: str,
    mode: str = "week",
    plaza: str = K.PLAZA,
    window=K.WINDOW,
    history_start=K.HISTORY_START,
) -> DataFrame:
    """Cohort tags' trips in the week before the anchor (``week``) or since the history start (``history``)."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    if mode == "week":
        out = TP.lookback_trips(t, cohort, days=7, window=window)
    elif mode == "history":
        out = TP.lookback_trips(t, cohort, days=None, since=history_start, window=window)
    else:
        raise ValueError("mode must be 'week' or 'history'")
    return out.select(
        "tag_id", "txn_id", "exit_plaza_id", "trip_date", "anchor_date", F.col("gap").cast("int").alias("gap"),
        "discount_amount", "reason_desc",
    )


def last_trip_before(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Each cohort tag's last trip strictly before its anchor day."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return TP.last_trip_before(t, cohort, window=window).select(
        "tag_id", "anchor_date", "txn_id", "exit_ts", "exit_plaza_id", "response_code"
    )


def split_at_anchor(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Accepted exits at the plaza of training-cohort tags, marked observation or performance."""
    t, cohort = _cohort(spark, tables_dir, plaza, window, True)
    return TP.split_at_anchor(t, cohort, plaza, window).select(
        "txn_id", "tag_id", "trip_date", "anchor_date", F.col("gap").cast("int").alias("gap"), "part"
    )


def lag_slices(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Accepted exits at the plaza on each of the seven days before the anchor, with their lag."""
    t, cohort = _cohort(spark, tables_dir, plaza, window, True)
    return TP.lag_slices(t, cohort, plaza, window=window).select("txn_id", "tag_id", "trip_date", "anchor_date", "lag")


def cohort_label_counts(spark: SparkSession, tables_dir: str, window=K.WINDOW) -> DataFrame:
    """Per entry plaza: cohort size and make-up for the window."""
    return _label_counts(K.trips(spark, tables_dir), *window)


def tag_reactivation(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Lapsed tags of the window, their idle days and stale flag, and whether they returned the next week."""
    return C.tag_reactivation(K.trips(spark, tables_dir), plaza, *window)
