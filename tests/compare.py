"""Order-free comparison of a Spark result with a DuckDB result of the same columns."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("toll_txns", "qualified_trips", "week_flags", "tag_history_stats", "plaza_discount_flags", "toll_plazas")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` registered as a view by name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 6):.6f}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    missing = [c for c in columns if c not in rel.columns]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    return [tuple(_norm(v) for v in r) for r in rel.select(*[f'"{c}"' for c in columns]).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Same multiset of rows; floats compared to 1e-9."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), (
            f"{label}: row {i} differs\n  got      {ra}\n  expected {re_}"
        )
