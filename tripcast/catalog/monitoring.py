"""Validation and monitoring jobs over the transaction table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripcast.catalog import common as K
from tripcast.operators import features as FT
from tripcast.operators import journeys as JN
from tripcast.operators import monitoring as M
from tripcast.operators import movements as MV
from tripcast.operators import quality as Q
from tripcast.operators import reconcile as R
from tripcast.operators import traffic as TF
from tripcast.plans import jobs as J

#: The dates on which trips exit.
DATES = (K.HISTORY_START, dt.date(2025, 5, 31))
EARLIER_WINDOW = (dt.date(2025, 5, 12), dt.date(2025, 5, 18))


def validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each of the ten data rules, over the raw transactions."""
    return Q.validation_report(K.txns(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"))


def plaza_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exit day and (entry plaza, exit plaza): trips, distinct tags and mean travel minutes."""
    return M.plaza_pair_flows(K.trips(spark, tables_dir))


def approx_daily_plaza_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exit day and plaza: exact trips and an estimated number of distinct tags."""
    return M.approx_daily_plaza_tags(K.trips(spark, tables_dir))


def approx_recency_quantiles(
    spark: SparkSession, tables_dir: str, history_start=K.HISTORY_START, as_of=K.RUN_DATE
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days since the last trip, with the stale share."""
    stats = FT.history_stats(K.trips(spark, tables_dir), history_start, as_of)
    return M.approx_quantiles(stats, "min_days")


def heavy_hitter_tags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tags carrying at least 1% of all trips."""
    return M.heavy_hitter_tags(K.trips(spark, tables_dir), share)


def next_plaza(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the vehicles of each exit plaza pass next, how often and after how many hours."""
    trips = K.staged_trips(spark, tables_dir, "next_plaza", ["tag_id", "trip_date", "exit_ts", "txn_id", "exit_plaza_id"])
    return MV.next_plazas(K.stage(spark, MV.moves(trips), "next_plaza", "moves"))


def shared_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags used by several vehicles, by licence plate or by trips at the same time."""
    return MV.shared_tags(K.staged_trips(spark, tables_dir, "shared_tags", ["tag_id", "vehicle_number", "entry_ts", "exit_ts"]))


def reconcile_qualified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the document export lacks, repeats, holds outdated or should no longer hold."""
    return R.reconcile_documents(K.txns(spark, tables_dir), K.table(spark, tables_dir, "qualified_trips"))


def cohort_feature_drift(
    spark: SparkSession, tables_dir: str, earlier=EARLIER_WINDOW, later=K.WINDOW, history_start=K.HISTORY_START
) -> DataFrame:
    """Per entry plaza, how the cohort features of two performance windows differ."""
    trips = K.staged_trips(spark, tables_dir, "cohort_feature_drift")
    features = [J.cohort_features(trips, None, *window, history_start) for window in (earlier, later)]
    return M.feature_drift(*features)


def days_to_return(spark: SparkSession, tables_dir: str, dates=DATES) -> DataFrame:
    """Per plaza, the share of tags that are back within each number of days."""
    waits = TF.return_waits(K.trips(spark, tables_dir), *dates)
    return TF.days_to_return(K.stage(spark, waits, "days_to_return", "waits"))


def traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and approximate distinct tags by day, week and month, made from stored daily results."""
    daily = K.stage(spark, TF.daily_traffic(K.trips(spark, tables_dir)), "traffic_rollup", "daily")
    return TF.traffic_rollup(daily)


def plaza_count_alarms(spark: SparkSession, tables_dir: str, dates=DATES) -> DataFrame:
    """Days on which a plaza's daily traffic has moved to a new level."""
    return TF.count_alarms(TF.daily_counts(K.trips(spark, tables_dir), K.table(spark, tables_dir, "toll_plazas"), *dates))


def journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips joined into journeys."""
    return JN.journeys(K.trips(spark, tables_dir))


def route_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of plazas that many journeys share."""
    return JN.route_patterns(K.stage(spark, JN.routes(K.trips(spark, tables_dir)), "route_patterns", "routes"))


def convoy_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tags that keep passing the same plazas together."""
    return JN.convoy_tags(K.staged_trips(spark, tables_dir, "convoy_tags", ["tag_id", "txn_id", "exit_plaza_id", "exit_ts"]))
