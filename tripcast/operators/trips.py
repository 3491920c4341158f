"""Trips: the transaction table cleaned into one row per delivered trip.

``prepare_trips`` is the entry point of every job: it keeps the latest
version of each ``txn_id`` (corrections arrive later with a newer
``posted_ts``), trims tags, drops blank tags and adds the exit calendar date.
At scale the jobs read a table written once by the ingest job
(:mod:`tripcast.plans.ingest`), which already holds exactly these rows,
partitioned by ``trip_date`` so date filters prune whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import (
    ISO_FORMAT,
    US_FORMAT,
    accepted,
    blank_tag,
    calendar_date,
    date_param,
    lag_date,
    run_date,
    trim_tag,
)

ENTRY = "entry"
EXIT = "exit"


def latest_versions(txns: DataFrame, key: str = "txn_id", version: str = "posted_ts") -> DataFrame:
    """One row per ``key``: the version with the greatest ``version`` time.

    Rows equal in ``key`` and ``version`` are identical copies, so which one
    survives does not matter. Plans as one shuffle on ``key`` with a sort-based
    top-1 per key (Spark limits each group before the shuffle when it can).
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return txns.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def versions_of(log: DataFrame, txns: DataFrame) -> DataFrame:
    """Every version in ``log`` of the transactions in ``txns``.

    The lowest and highest ``txn_id`` looked for (one row, read on the driver)
    bound the scan. Ids rise with time, so files and row groups of other times
    are skipped by their statistics.
    """
    low, high = txns.agg(F.min("txn_id"), F.max("txn_id")).first()
    return log.where(F.col("txn_id").between(low, high)).join(txns.select("txn_id"), "txn_id", "left_semi")


def held_versions(txns: DataFrame) -> DataFrame:
    """Every version that was the latest of its ``txn_id`` at the end of some day.

    It was from the day it was posted to the day before ``replaced_on``, on
    which a later version was posted (NULL if none was).
    """
    later = F.lead(F.to_date("posted_ts")).over(Window.partitionBy("txn_id").orderBy("posted_ts"))
    return txns.withColumn("replaced_on", later).where(
        F.col("replaced_on").isNull() | (F.col("replaced_on") > F.to_date("posted_ts"))
    )


def normalize_trips(txns: DataFrame, *also: str) -> DataFrame:
    """Trim tags, drop rows whose tag is NULL or empty, add ``trip_date``; columns named in ``also`` are kept.

    Repeated rows and re-delivered versions stay; ``trip_date`` is the calendar
    date of ``exit_ts`` (wall-clock, no zone shift).
    """
    return (
        txns.where(~blank_tag("tag_id"))
        .withColumn("tag_id", trim_tag("tag_id"))
        .withColumn("trip_date", calendar_date("exit_ts"))
        .select(*S.TRIP_COLUMNS, *also)
    )


def prepare_trips(txns: DataFrame) -> DataFrame:
    """Latest version per ``txn_id``, then :func:`normalize_trips`."""
    return normalize_trips(latest_versions(txns))


def plaza_column(side: str) -> str:
    if side not in (ENTRY, EXIT):
        raise ValueError(f"side must be {ENTRY!r} or {EXIT!r}, not {side!r}")
    return f"{side}_plaza_id"


def at_plaza(plaza: str, side: str = EXIT) -> Column:
    """Plaza code equal to ``plaza`` as exact text ('4101' is not '004101')."""
    return F.coalesce(F.col(plaza_column(side)) == F.lit(plaza), F.lit(False))


def filter_trips(trips: DataFrame, plaza: str, side: str = EXIT, accepted_only: bool = False) -> DataFrame:
    """Trips at one entry or exit plaza, optionally only accepted ones."""
    cond = at_plaza(plaza, side)
    if accepted_only:
        cond = cond & accepted()
    return trips.where(cond)


def in_date_range(col: str | Column, start: dt.date | str, end: dt.date | str) -> Column:
    """Calendar date of ``col`` within ``start..end``, both ends inclusive."""
    d = calendar_date(col)
    return d.between(date_param(start, "start date"), date_param(end, "end date"))


def trips_between(trips: DataFrame, start: dt.date | str, end: dt.date | str, time_col: str = "exit_ts") -> DataFrame:
    """Trips whose ``time_col`` calendar date lies in ``start..end`` inclusive.

    Any time on the end date counts; midnight of the day after does not; NULL
    times are dropped. On ``exit_ts`` the test is on ``trip_date``, which a
    trips table partitioned by ``trip_date`` prunes at the scan.
    """
    if time_col == "exit_ts" and "trip_date" in trips.columns:
        return trips.where(
            F.col("trip_date").between(date_param(start, "start date"), date_param(end, "end date"))
        )
    return trips.where(in_date_range(time_col, start, end))


def latest_trip_per_tag(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each tag's whole latest trip: greatest ``exit_ts``, ties to the greatest ``txn_id``.

    Built as one aggregation of ``max_by(row, (exit_ts, txn_id))``, so each
    task keeps only its running best row per tag before the shuffle: a tag
    holding a large share of all trips sends one row per task, not all its
    trips, to a single reducer.
    """
    cols = columns or S.TXN_COLUMNS
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("exit_ts", "txn_id"))
    return trips.groupBy("tag_id").agg(best.alias("_t")).select(
        *[F.col(f"_t.{c}").alias(c) for c in cols]
    )


def distinct_exit_plazas(trips: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Distinct non-NULL exit plaza codes of trips posted ``as_of - days .. as_of``.

    Codes are exact text, so '4107' and '004107' are two plazas, and codes
    missing from the plaza list still appear.
    """
    d = run_date(as_of)
    return (
        trips.where(in_date_range("posted_ts", d - dt.timedelta(days=days), d))
        .where(F.col("exit_plaza_id").isNotNull())
        .select(F.col("exit_plaza_id").alias("plaza_id"))
        .distinct()
    )


def lag_dates(trips: DataFrame, days: int = 7) -> DataFrame:
    """For each distinct exit date, the ``days`` dates before it and their two text forms."""
    anchors = trips.select(calendar_date("exit_ts").alias("anchor_date")).where(
        F.col("anchor_date").isNotNull()
    ).distinct()
    lagged = anchors.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return lagged.select(
        "anchor_date",
        F.col("k").cast("int").alias("k"),
        lag_date("anchor_date", F.col("k")).alias("lag_date"),
    ).select(
        "anchor_date",
        "k",
        "lag_date",
        F.date_format("lag_date", US_FORMAT).alias("us_text"),
        F.date_format("lag_date", ISO_FORMAT).alias("iso_text"),
    )
