"""Headerless CSV export of training rows, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps keep microseconds; quotes inside text are doubled (RFC 4180),
# records may span lines, and leading or trailing spaces are kept (Spark trims
# them on write by default), so any text survives the round trip.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as CSV; an existing ``path`` is an error and stays untouched."""
    (
        df.write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("quoteAll", "false")
        .csv(path)
    )


# On write a NULL is an empty unquoted field and an empty text is "" (Spark's
# defaults). Reading with a NULL marker that text never holds (the NUL
# character) keeps the two apart: only the unquoted empty field reads as NULL.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` under a declared schema; NULL and empty text stay apart."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
