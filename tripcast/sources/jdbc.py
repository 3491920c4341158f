"""Parallel JDBC reads of the transaction store and the plaza list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripcast.sources.tables import conform

DEFAULT_FETCH_SIZE = 100_000


def jdbc_read_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    schema: T.StructType | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``.

    With a partition column and bounds, Spark issues ``num_partitions``
    range queries on that column in parallel; ``customSchema`` pins the types
    of the declared columns so nothing is inferred from the database's metadata.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower and upper bounds and a partition count")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    if schema is not None:
        opts["customSchema"] = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    opts.update(extra or {})
    return opts


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = "txn_id",
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load ``table`` in ``num_partitions`` parallel slices of ``partition_column``.

    When ``bounds`` is not given, one small query asks the database for the
    column's minimum and maximum. The result has exactly ``schema``'s columns
    and types. Rows outside the bounds are still read (by the first and last
    slice), so the bounds only balance the slices.
    """
    extra = dict(properties or {})
    if partition_column is not None and bounds is None:
        probe = (
            spark.read.format("jdbc")
            .options(
                url=url,
                query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
                **extra,
            )
            .load()
            .first()
        )
        lo, hi = (probe["lo"], probe["hi"]) if probe is not None else (None, None)
        bounds = (int(lo), int(hi) + 1) if lo is not None else (0, 1)
    opts = jdbc_read_options(
        url,
        table,
        partition_column,
        bounds[0] if bounds else None,
        bounds[1] if bounds else None,
        num_partitions if partition_column else None,
        fetch_size,
        schema,
        extra,
    )
    return conform(spark.read.format("jdbc").options(**opts).load(), schema)
