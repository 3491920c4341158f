"""Standard run parameters and loaders shared by the catalog jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators.trips import normalize_trips, prepare_trips
from tripcast.sources.documents import read_documents, write_documents
from tripcast.sources.tables import read_named_table

# Standard parameters of the daily jobs: the plaza studied, its seven-day
# performance window, the start of the trip history and the grid's run date.
PLAZA = "004101"
WINDOW = (dt.date(2025, 5, 19), dt.date(2025, 5, 25))
HISTORY_START = dt.date(2025, 3, 1)
RUN_DATE = dt.date(2025, 5, 26)


def txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transactions under the declared schema."""
    return read_named_table(spark, tables_dir, "toll_txns")


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with trimmed, non-blank tags and ``trip_date``; repeats kept."""
    return normalize_trips(txns(spark, tables_dir))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per ``txn_id``, trimmed non-blank tags, ``trip_date``."""
    return prepare_trips(txns(spark, tables_dir))


def staged_trips(spark: SparkSession, tables_dir: str, job: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`trips`, or some of its columns, computed once and written below the run folder; read back.

    Jobs that use trips in several branches of one plan (cohort, history,
    labels, several windows or run dates) read this table: the delivery is
    shuffled once to keep the latest version of each ``txn_id``, instead of
    once per branch (twelve times for four stacked training windows), and
    each branch then scans only the columns it needs. The write also cuts
    the lineage, so a lost executor never recomputes the deduplication.
    The files are those of the deduplicating shuffle, so their number and
    size follow the session's shuffle partitioning.
    """
    return stage(spark, trips(spark, tables_dir).select(*(columns or S.TRIP_COLUMNS)), job, "trips")


def stage(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written once to a fresh folder below the run folder of ``job`` and read back.

    For an intermediate result that several branches of a plan read (a
    labelled cohort): it is computed once, and the branches scan the stored
    copy. The write also cuts the lineage.
    """
    path = f"{work_dir(spark, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stager(spark: SparkSession, job: str, name: str):
    """A one-argument form of :func:`stage` for jobs that stage several frames of one kind."""
    return lambda df: stage(spark, df, job, name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_named_table(spark, tables_dir, name)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the session's ``spark.checkpoint.dir``.

    The setting names a folder every executor can reach; without it a job
    that writes cannot run.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/tripcast/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def publish(
    spark: SparkSession, job: str, frames: dict[str, DataFrame], base: str | None = None
) -> dict[str, DataFrame]:
    """Append each frame to its own document collection below ``base``; return the collections read back.

    Without ``base`` they go to a fresh run folder.

    Reading back the written collection gives the caller the stored rows and
    cuts the lineage, so a second output computed from the first reuses the
    stored copy instead of recomputing it.
    """
    base = base or work_dir(spark, job)
    out = {}
    for name, df in frames.items():
        path = f"{base}/{name}"
        write_documents(df, path)
        out[name] = read_documents(spark, path, df.schema)
    return out
