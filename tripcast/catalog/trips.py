"""Trip-level jobs: normalizing, filtering, latest trips, run-week plazas and lag dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.catalog import common as K
from tripcast.operators import trips as T


def normalize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with a non-blank tag, tag trimmed, with ``trip_date``; repeats kept."""
    return K.raw_trips(spark, tables_dir)


def filter_trips(
    spark: SparkSession, tables_dir: str, plaza: str = K.PLAZA, side: str = T.EXIT, accepted_only: bool = True
) -> DataFrame:
    """Trips at one entry or exit plaza, by exact code, optionally only accepted ones."""
    out = T.filter_trips(K.raw_trips(spark, tables_dir), plaza, side, accepted_only)
    return out.select("txn_id", "tag_id", "response_code", "entry_plaza_id", "exit_plaza_id", "exit_ts", "posted_ts", "trip_date")


def trips_between(
    spark: SparkSession, tables_dir: str, start=K.WINDOW[0], end=K.WINDOW[1], time_col: str = "exit_ts"
) -> DataFrame:
    """Trips whose exit (or posting) date lies in an inclusive date range."""
    out = T.trips_between(K.raw_trips(spark, tables_dir), start, end, time_col)
    return out.select("txn_id", "tag_id", "exit_plaza_id", "exit_ts", "posted_ts", "trip_date")


def latest_trip_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's whole latest trip by exit time, ties to the higher ``txn_id``."""
    return T.latest_trip_per_tag(K.trips(spark, tables_dir))


def distinct_exit_plazas(spark: SparkSession, tables_dir: str, as_of=K.RUN_DATE) -> DataFrame:
    """Exit plaza codes of trips posted in the run week ``as_of - 7 .. as_of``."""
    return T.distinct_exit_plazas(K.raw_trips(spark, tables_dir), as_of)


def lag_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven dates before every exit date, as dates and as US and ISO text."""
    return T.lag_dates(K.txns(spark, tables_dir))
