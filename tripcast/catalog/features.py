"""Feature jobs: weekly flags, discounts, history statistics and the cohort feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.catalog import common as K
from tripcast.operators import cohort as C
from tripcast.operators import features as FT
from tripcast.operators import scoring as SC
from tripcast.plans import jobs as J

FLAGS = [f"travelled_{k}" for k in range(1, 8)]


def _cohort(spark, tables_dir, plaza, window):
    t = K.trips(spark, tables_dir)
    return t, C.label_cohort(t, plaza, window[0], window[1])


def daily_discounts(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Discount total per cohort tag and day in the week before its anchor, at the plaza."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return FT.daily_discounts(t, cohort, 7, window).select("tag_id", "trip_date", "discount_total")


def recent_discount(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Each cohort tag's discount total on its latest travel day in the week before its anchor."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return FT.recent_discount(FT.daily_discounts(t, cohort, 7, window), cohort).select("tag_id", "discount")


def trip_frequency(spark: SparkSession, tables_dir: str, history_start=K.HISTORY_START, as_of=K.RUN_DATE) -> DataFrame:
    """Per tag: distinct travel days and trips from the history start to the day before the run date."""
    return FT.history_stats(K.trips(spark, tables_dir), history_start, as_of).select(
        "tag_id", "unique_days", "trip_count"
    )


def trip_recency(spark: SparkSession, tables_dir: str, history_start=K.HISTORY_START, as_of=K.RUN_DATE) -> DataFrame:
    """Per tag: days since its last and first trip as of the run date, and their span."""
    return FT.history_stats(K.trips(spark, tables_dir), history_start, as_of).select(
        "tag_id", "min_days", "max_days", "span_days"
    )


def daily_pass_flag(spark: SparkSession, tables_dir: str, history_start=K.HISTORY_START, as_of=K.RUN_DATE) -> DataFrame:
    """Per tag: 1 if any trip in its history used a daily pass (case-sensitive 'Daily')."""
    return FT.daily_pass_by_tag(K.trips(spark, tables_dir), history_start, as_of)


def travel_flags(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Per cohort tag: exits at the plaza on each of the seven days before its anchor, newest first."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return FT.travel_flags(t, cohort, 7, window).select("tag_id", *FLAGS)


def plaza_travel_flags(spark: SparkSession, tables_dir: str, as_of=K.RUN_DATE) -> DataFrame:
    """Per tag and exit plaza: posting-day flags for the week before the run date, oldest first."""
    return FT.plaza_travel_flags(K.trips(spark, tables_dir), as_of)


def travel_calendar(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Seven rows per cohort tag, one per day before its anchor, 1 where it exited at the plaza."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    return FT.travel_calendar(t, cohort, 7, window).select("tag_id", "lag", "travel_date", "travelled")


def plaza_discount_flag(spark: SparkSession, tables_dir: str, history_start=K.HISTORY_START, as_of=K.RUN_DATE) -> DataFrame:
    """Per tag and exit plaza: any positive discount in the history, with trip and day counts."""
    return FT.plaza_discount_flag(K.trips(spark, tables_dir), history_start, as_of)


def fill_missing_features(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """History features for every cohort tag at its anchor, zeros without history."""
    t, cohort = _cohort(spark, tables_dir, plaza, window)
    hist = FT.history_features(t, cohort, history_start, window)
    return FT.fill_missing_features(cohort, hist).select(
        "tag_id", "unique_days", "trip_count", "min_days", "max_days", "span_days", "daily_pass"
    )


def _features(spark, tables_dir, plaza, window, history_start) -> DataFrame:
    trips = K.staged_trips(spark, tables_dir, "cohort_features")
    cohort = K.stage(spark, C.label_cohort(trips, plaza, window[0], window[1]), "cohort_features", "cohort")
    return J.cohort_features(trips, plaza, window[0], window[1], history_start, cohort=cohort)


def cohort_features(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """The cohort job's feature table for one plaza and window, written to a document collection."""
    feats = _features(spark, tables_dir, plaza, window, history_start).select(*J.FEATURE_COLUMNS)
    return K.publish(spark, "cohort_features", {"features": feats})["features"]


def all_plaza_cohort_features(
    spark: SparkSession, tables_dir: str, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """Cohort features for every entry plaza in one plan, one row per (plaza, tag)."""
    return _features(spark, tables_dir, None, window, history_start).select(*J.FEATURE_COLUMNS)


def cohort_scores(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """Inline-model scores of one plaza's cohort; features and scores go to document collections.

    The scores are computed from the stored features, so the features are
    computed once for both outputs.
    """
    feats = _features(spark, tables_dir, plaza, window, history_start).select(*J.FEATURE_COLUMNS)
    stored = K.publish(spark, "cohort_features", {"features": feats})["features"]
    scores = J.cohort_scores(stored)
    return K.publish(spark, "cohort_scores", {"scores": scores})["scores"]


def cohort_scores_all_plazas(
    spark: SparkSession, tables_dir: str, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """Inline-model scores for every entry plaza's cohort in one job, written to a collection."""
    feats = _features(spark, tables_dir, None, window, history_start)
    scores = J.cohort_scores(feats).select("plaza_id", "tag_id", "probability")
    return K.publish(spark, "cohort_scores_all_plazas", {"scores": scores})["scores"]


def score_inline(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """The inline model's density and stale terms, ``z`` and probability per cohort tag."""
    feats = _features(spark, tables_dir, plaza, window, history_start)
    return SC.score_inline(feats).select("tag_id", "density_term", "stale_term", "z", "probability")
