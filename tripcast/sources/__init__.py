"""Readers and writers: parquet tables, JDBC, document collections and CSV."""

from tripcast.sources.csv import read_csv, write_csv
from tripcast.sources.documents import read_documents, write_documents
from tripcast.sources.jdbc import jdbc_read_options, read_jdbc
from tripcast.sources.tables import conform, read_named_table, read_table, table_path

__all__ = [
    "conform",
    "jdbc_read_options",
    "read_csv",
    "read_documents",
    "read_jdbc",
    "read_named_table",
    "read_table",
    "table_path",
    "write_csv",
    "write_documents",
]
