"""Scoring jobs: stored feature collections, scores from trips, backtests and their evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog import common as K
from tripcast.functions.columns import run_date
from tripcast.operators import calibration as CB
from tripcast.operators import scoring as SC
from tripcast.operators import traffic as TF
from tripcast.plans import jobs as J
from tripcast.plans import plaza_models as PM
from tripcast.plans import refit as RF

BACKTEST_DATES = ("2025-04-01", "2025-05-31")
#: Last day of the outcomes that calibration learns from.
LEARNED_UNTIL = "2025-04-30"
#: What the scoring features are derived from.
SCORING_COLUMNS = ["tag_id", "trip_date", "posted_ts", "exit_plaza_id", "reason_desc", "discount_amount"]
REFIT_WEEKS = ("2025-04-28", "2025-05-05", "2025-05-12", "2025-05-19")


def _stored(spark, tables_dir):
    return (
        K.table(spark, tables_dir, "week_flags"),
        K.table(spark, tables_dir, "tag_history_stats"),
        K.table(spark, tables_dir, "plaza_discount_flags"),
    )


def join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of stored grid, history and discount rows that share tag and plaza."""
    return SC.join_features(*_stored(spark, tables_dir))


def known_plaza_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, listed plaza) pairs present in all three stored collections."""
    return SC.known_plaza_pairs(*_stored(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"))


def score_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard model on every joined stored feature combination."""
    return SC.score_standard(SC.join_features(*_stored(spark, tables_dir)))


def plaza_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standard-model score per tag and listed plaza, written to a document collection."""
    scores = SC.plaza_scores(*_stored(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"))
    return K.publish(spark, "plaza_scores", {"scores": scores})["scores"]


def travel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel density of each stored history row, in real and integer form."""
    return SC.travel_density(K.table(spark, tables_dir, "tag_history_stats"))


def stale_flag(spark: SparkSession, tables_dir: str, threshold: int = 15) -> DataFrame:
    """Each stored history row marked stale when its last trip is over ``threshold`` days back."""
    return SC.stale_tags(K.table(spark, tables_dir, "tag_history_stats"), threshold)


def latest_grid_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored grid row per tag and plaza, from the most recent run."""
    return SC.latest_grid_per_pair(K.table(spark, tables_dir, "week_flags"))


def plaza_scores_from_trips(
    spark: SparkSession, tables_dir: str, as_of=K.RUN_DATE, history_start=K.HISTORY_START
) -> DataFrame:
    """Derive grid, history and discount features from trips and score every tag at every listed plaza."""
    trips = K.staged_trips(spark, tables_dir, "plaza_scores_from_trips", SCORING_COLUMNS)
    return J.plaza_scores_from_trips(trips, K.table(spark, tables_dir, "toll_plazas"), as_of, history_start)


def derive_scoring_inputs(
    spark: SparkSession, tables_dir: str, as_of=K.RUN_DATE, history_start=K.HISTORY_START
) -> DataFrame:
    """Write the grid, history and discount collections for a run date; return the stored grid."""
    trips = K.staged_trips(spark, tables_dir, "scoring_inputs", SCORING_COLUMNS)
    grid, history, discounts = J.scoring_inputs(trips, as_of, history_start)
    stored = K.publish(spark, "scoring_inputs", {"grid": grid, "history": history, "discounts": discounts})
    return stored["grid"]


def _backtest(spark, tables_dir, dates, history_start):
    return J.score_backtest(K.trips(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"), dates[0], dates[1], history_start)


def score_backtest(
    spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, history_start=K.HISTORY_START
) -> DataFrame:
    """Standard scores for every run date in a range, with whether the tag passed the plaza that day."""
    return _backtest(spark, tables_dir, dates, history_start)


def score_auc_by_plaza(
    spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, history_start=K.HISTORY_START
) -> DataFrame:
    """Per plaza: how well the backtest scores rank tags that passed above those that did not."""
    return J.auc_by_plaza(_backtest(spark, tables_dir, dates, history_start))


def score_calibration(
    spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, history_start=K.HISTORY_START
) -> DataFrame:
    """Predicted against observed pass rates in ten probability bins over the backtest."""
    return J.calibration(_backtest(spark, tables_dir, dates, history_start))


def calibrated_scores(
    spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, learned_until=LEARNED_UNTIL, history_start=K.HISTORY_START, out: str | None = None
) -> DataFrame:
    """Backtest scores after ``learned_until``, with the pass rate that scores like them had up to then.

    The mapping is saved below ``out`` by that date; a later run there uses it as it is.
    """
    scores = K.stage(spark, _backtest(spark, tables_dir, dates, history_start), "calibrated_scores", "scores")
    until = run_date(learned_until)
    mapping = CB.saved_mapping(
        spark, out or f"{K.work_dir(spark, 'calibrated_scores')}/mapping", until, lambda: scores.where(F.col("as_of") <= F.lit(until))
    )
    return CB.calibrate(scores.where(F.col("as_of") > F.lit(until)), mapping)


def expected_plaza_traffic(
    spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, learned_until=LEARNED_UNTIL, history_start=K.HISTORY_START, out: str | None = None
) -> DataFrame:
    """Per day and plaza: how many of the scored tags to expect, how many came, and how many came unscored."""
    scores = calibrated_scores(spark, tables_dir, dates, learned_until, history_start, out)
    first = run_date(learned_until) + dt.timedelta(days=1)
    return TF.expected_traffic(scores, K.trips(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"), first, dates[1])


def weekly_model_refit(
    spark: SparkSession,
    tables_dir: str,
    weeks=REFIT_WEEKS,
    dates=BACKTEST_DATES,
    history_start=K.HISTORY_START,
    out: str | None = None,
) -> DataFrame:
    """The standard model refitted before each week, saved as a named version and compared with the fixed weights."""
    examples = J.backtest_examples(K.trips(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"), *dates, history_start)
    patterns = K.stage(spark, RF.example_patterns(examples), "weekly_model_refit", "patterns")
    return RF.weekly_refit(patterns, out or f"{K.work_dir(spark, 'weekly_model_refit')}/models", dates[0], weeks)


def plaza_models(spark: SparkSession, tables_dir: str, dates=BACKTEST_DATES, history_start=K.HISTORY_START) -> DataFrame:
    """Weights of the standard model for each plaza, fitted on the backtest and drawn towards common ones."""
    examples = J.backtest_examples(K.trips(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"), *dates, history_start)
    return PM.plaza_models(K.stage(spark, PM.plaza_patterns(examples), "plaza_models", "patterns"))
