"""Parquet tables read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table with a declared schema (no inference).

    Column pruning and filters on the returned frame reach the parquet scan.
    """
    return spark.read.schema(schema).parquet(path)


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``toll_txns``, ``week_flags``, ...) from a folder."""
    return read_table(spark, table_path(tables_dir, name), S.TABLES[name])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order and with its types.

    Extra columns are dropped; a missing column is an error. Works on an
    empty frame too, so the result always has exactly this schema.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
