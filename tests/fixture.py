"""A twenty-trip toll table built by hand, covering day boundaries, ties, NULLs and the label rules.

All tags and amounts are made up for the tests. Run parameters: plaza
002001, window 2017-03-24..2017-03-30, history start 2016-01-01, run date
2017-03-28; every trip is posted at its exit time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S

PLAZA = "002001"
WINDOW = (dt.date(2017, 3, 24), dt.date(2017, 3, 30))
HISTORY_START = dt.date(2016, 1, 1)
RUN_DATE = dt.date(2017, 3, 28)
LISTED_PLAZAS = ["002001", "002002", "002004"]

# txn_id, tag_id, entry_plaza_id, exit_plaza_id, exit_ts, response_code, reason_desc, discount_amount
TRIPS = [
    (1, "T1", "002001", "002001", "2017-03-10 08:00:00", "A", "Single", "0.00"),
    (2, "T1", "002001", "002001", "2017-03-21 00:00:00", "A", "Single", "0.00"),
    (3, "T1", "002001", "002001", "2017-03-25 09:00:00", "A", "Daily Pass", "5.00"),
    (4, "T1", "002001", "002001", "2017-03-25 18:00:00", "A", "Single", "2.50"),
    (5, "T1", "002002", "002002", "2017-03-26 12:00:00", "A", "Single", "0.00"),
    (6, "T1", "002001", "002001", "2017-03-27 23:59:59", "A", "Single", "1.00"),
    (7, "T1", "002001", "002001", "2017-03-28 07:00:00", "A", "Single", "0.00"),
    (8, "T2", "002001", "002001", "2017-03-08 10:00:00", "A", "daily pass", "0.00"),
    (9, "T3", "002001", "002001", "2017-03-09 10:00:00", "A", None, None),
    (10, "T3", "002001", "002001", "2017-03-09 10:00:00", "A", "Single", "0.00"),
    (11, "T4", "002001", "002001", "2017-04-02 10:00:00", "A", "Single", "0.00"),
    (12, "T5", "002001", "002001", "2017-03-20 10:00:00", "R", "Single", None),
    (13, "T20", "002001", "002001", "2017-03-22 10:00:00", "A", "Single", "0.00"),
    (14, "T20", "002001", "002001", "2017-03-23 10:00:00", "A", "Single", "0.00"),
    (15, "T20", "002001", "002001", "2017-03-24 00:00:00", "A", "Single", "0.00"),
    (16, "T6", "002001", "002001", "2015-12-31 10:00:00", "A", "Single", "0.00"),
    (17, "T6", "002001", "002002", "2017-03-30 23:59:59", "A", "Single", "0.00"),
    (18, "T7", "002002", "002002", "2017-03-28 06:00:00", "A", "Single", "0.00"),
    (19, "T8", "002009", "002009", "2017-03-27 06:00:00", "A", "Single", "0.00"),
    (20, None, "002001", "002001", "2017-03-26 06:00:00", "A", "Single", "0.00"),
]


def txn_rows(rows=TRIPS) -> list[tuple]:
    """The trips as full transaction rows under the declared schema."""
    out = []
    for txn_id, tag, entry, exit_, ts, code, reason, amount in rows:
        t = dt.datetime.fromisoformat(ts)
        out.append(
            (
                txn_id, txn_id + 1000, code, 1, 1, tag, "R01", reason, "VC4",
                t - dt.timedelta(minutes=20), t, f"P{txn_id}", entry, exit_, t,
                None if amount is None else Decimal(amount),
            )
        )
    return out


def txns(spark: SparkSession, rows=TRIPS) -> DataFrame:
    return spark.createDataFrame(txn_rows(rows), S.TOLL_TXNS)


def plazas(spark: SparkSession) -> DataFrame:
    rows = [(p, f"Plaza {p}", "HW-1", "N", 4, dt.date(2000, 1, 1), True) for p in LISTED_PLAZAS]
    return spark.createDataFrame(rows, S.TOLL_PLAZAS)


def documents(spark: SparkSession) -> DataFrame:
    """The accepted trips as qualified-trip documents."""
    rows = [
        (f"d{r[0]:023d}", r[0], r[5], r[13], r[10], r[14])
        for r in txn_rows()
        if r[2] == "A" and r[5] is not None
    ]
    return spark.createDataFrame(rows, S.QUALIFIED_TRIPS)
