"""Committed outputs: data folders that readers see only once a commit marker exists.

Restartable jobs write each attempt's data to a fresh folder and then a small
commit marker naming what that attempt completed. Readers take only
committed attempts, so a job stopped part-way (an executor lost, the driver
killed) leaves nothing a reader can see, and a restart finishes only what no
earlier attempt committed. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
DATA = "data"


def new_attempt() -> str:
    """A sortable, unique attempt id (UTC time, then random)."""
    return dt.datetime.now(dt.timezone.utc).strftime("a%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:8]


def commit(spark: SparkSession, table_dir: str, attempt: str, keys: list, key_type: T.DataType) -> None:
    """Record that ``attempt`` completed the slices ``keys`` (e.g. run dates)."""
    rows = [(k,) for k in keys]
    schema = T.StructType([T.StructField("slice", key_type, True)])
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(
        f"{table_dir}/{COMMITS}/attempt={attempt}"
    )


def _commit_log(spark: SparkSession, table_dir: str, key_type: T.DataType) -> DataFrame | None:
    schema = T.StructType([T.StructField("slice", key_type, True), T.StructField("attempt", T.StringType(), True)])
    try:
        return spark.read.schema(schema).parquet(f"{table_dir}/{COMMITS}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed(spark: SparkSession, table_dir: str, key_type: T.DataType) -> DataFrame:
    """(slice, attempt) pairs of every commit; empty when nothing was committed yet."""
    log = _commit_log(spark, table_dir, key_type)
    if log is None:
        schema = T.StructType([T.StructField("slice", key_type, True), T.StructField("attempt", T.StringType(), True)])
        return spark.createDataFrame([], schema)
    return log


def committed_slices(spark: SparkSession, table_dir: str, key_type: T.DataType) -> list:
    """The distinct committed slice keys, read on the driver (one small row per slice)."""
    return sorted({r["slice"] for r in committed(spark, table_dir, key_type).select("slice").distinct().collect()})


def newest_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The attempt whose snapshot readers see; None when nothing was committed yet."""
    return committed(spark, table_dir, T.StringType()).agg(F.max("attempt")).first()[0]


def write_attempt(df: DataFrame, table_dir: str, attempt: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the data of ``attempt`` (a fresh folder; never overwrites).

    A partitioned write is first rebalanced on its partition columns, so
    adaptive execution groups each partition value into few files of the
    advisory size (splitting a large value, merging small ones) instead of
    one file per task and value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_dir}/{DATA}/attempt={attempt}")


def read_committed_slices(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    key_type: T.DataType,
    max_slice=None,
    only=None,
) -> DataFrame:
    """Every committed slice's rows, each slice from the latest attempt that committed it.

    For tables that grow by appending one slice per commit (a micro-batch, a
    day): the result is the union of all slices, optionally only those whose
    key is at most ``max_slice``, or only the slice ``only``. A replayed slice
    is read once.
    """
    c = _commit_log(spark, table_dir, key_type)
    if c is None:
        return spark.createDataFrame([], schema)
    if max_slice is not None:
        c = c.where(F.col("slice") <= F.lit(max_slice))
    if only is not None:
        c = c.where(F.col("slice") == F.lit(only))
    # One small row per slice on the driver; only the folders named there are listed and read.
    live = sorted({r["attempt"] for r in c.groupBy("slice").agg(F.max("attempt").alias("attempt")).collect()})
    if not live:
        return spark.createDataFrame([], schema)
    folders = [f"{table_dir}/{DATA}/attempt={a}" for a in live]
    return spark.read.schema(schema).option("basePath", f"{table_dir}/{DATA}").parquet(*folders).select(*schema.fieldNames())


def read_committed(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    slice_column: str | None,
    key_type: T.DataType,
) -> DataFrame:
    """The committed data: per slice, the rows of the latest attempt that committed it.

    ``slice_column`` is the partition column holding the slice key, or None
    when each attempt is one whole snapshot (its commit names one slice).
    """
    c = _commit_log(spark, table_dir, key_type)
    if c is None:
        return spark.createDataFrame([], schema)
    # Commits are written after their data, so a committed table has a data folder.
    full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType(), True)])
    data = spark.read.schema(full).option("basePath", f"{table_dir}/{DATA}").parquet(f"{table_dir}/{DATA}")
    # One small row per slice on the driver; as literals they prune the folders of superseded attempts.
    live: dict[str, list] = {}
    for r in c.groupBy("slice").agg(F.max("attempt").alias("attempt")).collect():
        live.setdefault(r["attempt"], []).append(r["slice"])
    if slice_column is None:
        return data.where(F.col("attempt") == max(live)).select(*schema.fieldNames())
    keep = F.lit(False)
    for attempt, slices in live.items():
        keep = keep | ((F.col("attempt") == attempt) & F.col(slice_column).isin(slices))
    return data.where(keep).select(*schema.fieldNames())
