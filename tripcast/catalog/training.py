"""Training jobs: anchor-day labels, training rows, their CSV export and the lag-weight model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.catalog import common as K
from tripcast.operators import cohort as C
from tripcast.operators import training as TR
from tripcast.plans import jobs as J
from tripcast.plans import model as MD
from tripcast.sources.csv import read_csv, write_csv

TRAINING_WINDOW_STARTS = ("2025-04-28", "2025-05-05", "2025-05-12", "2025-05-19")


def _accepted_cohort(spark, tables_dir, plaza, window):
    t = K.trips(spark, tables_dir)
    return t, C.label_cohort(t, plaza, window[0], window[1], accepted_negatives=True)


def event_label(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Per training-cohort tag: 1 if it made an accepted exit at the plaza on its anchor day."""
    return TR.event_label(*_accepted_cohort(spark, tables_dir, plaza, window), plaza, window)


def lag_labels(spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW) -> DataFrame:
    """Per training-cohort tag: accepted exits at the plaza on each of the seven days before its anchor."""
    return TR.lag_labels(*_accepted_cohort(spark, tables_dir, plaza, window), plaza, window=window)


def _training_rows(spark, tables_dir, plaza, window, skip_latest) -> DataFrame:
    trips = K.staged_trips(spark, tables_dir, "training_set")
    return J.training_set(trips, plaza, window[0], window[1], skip_latest, K.stager(spark, "training_set", "cohort"))


def export_training_rows(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write training rows as headerless CSV to a fresh folder; return the files read back."""
    path = f"{K.work_dir(spark, job)}/rows.csv"
    write_csv(rows, path, header=False)
    return read_csv(spark, path, S.TRAINING_ROWS, header=False)


def training_set(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, skip_latest: int = 0
) -> DataFrame:
    """Labelled training rows of one plaza and window, exported as headerless CSV."""
    return export_training_rows(spark, _training_rows(spark, tables_dir, plaza, window, skip_latest), "training_set")


def write_training_csv(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window=K.WINDOW, skip_latest: int = 0
) -> DataFrame:
    """The CSV export of the training rows, read back under the training schema."""
    return export_training_rows(spark, _training_rows(spark, tables_dir, plaza, window, skip_latest), "training_csv")


def training_set_windows(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window_starts=TRAINING_WINDOW_STARTS
) -> DataFrame:
    """Training rows of several seven-day windows stacked by name, with ``window_start``."""
    trips = K.staged_trips(spark, tables_dir, "training_set_windows")
    return J.training_set_windows(trips, plaza, window_starts, stage=K.stager(spark, "training_set_windows", "cohort"))


def fit_pass_model(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, window_starts=TRAINING_WINDOW_STARTS
) -> DataFrame:
    """Lag-flag weights fitted on the stacked training rows."""
    trips = K.staged_trips(spark, tables_dir, "fit_pass_model")
    return MD.fit_lag_weights(J.training_set_windows(trips, plaza, window_starts))


def score_training_rows(
    spark: SparkSession,
    tables_dir: str,
    plaza: str = K.PLAZA,
    window=K.WINDOW,
    window_starts=TRAINING_WINDOW_STARTS,
) -> DataFrame:
    """The fitted lag weights applied to one window's training rows, beside the label."""
    t = K.staged_trips(spark, tables_dir, "score_training_rows")
    weights = MD.fit_lag_weights(J.training_set_windows(t, plaza, window_starts))
    rows = J.training_set(t, plaza, window[0], window[1])
    return MD.apply_lag_weights(rows, weights).select("tag_id", "anchor_date", "event", "probability")
