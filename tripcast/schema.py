"""Declared schemas for every table the jobs read or write.

Every reader in :mod:`tripcast.sources` takes one of these schemas, so no job
depends on schema inference. Times are wall-clock plaza time without a zone
(``timestamp_ntz``); plaza codes and tags are text.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)

# Processed toll transactions as the transaction store delivers them.
TOLL_TXNS = _struct(
    ("txn_id", T.LongType()),
    ("toll_txn_id", T.LongType()),
    ("response_code", T.StringType()),
    ("txn_status_id", T.IntegerType()),
    ("trip_stage_id", T.IntegerType()),
    ("tag_id", T.StringType()),
    ("reason_code", T.StringType()),
    ("reason_desc", T.StringType()),
    ("vehicle_class", T.StringType()),
    ("entry_ts", TS),
    ("exit_ts", TS),
    ("vehicle_number", T.StringType()),
    ("entry_plaza_id", T.StringType()),
    ("exit_plaza_id", T.StringType()),
    ("posted_ts", TS),
    ("discount_amount", MONEY),
)
TXN_COLUMNS = [f.name for f in TOLL_TXNS.fields]

# A trip is a transaction with a trimmed tag and its exit calendar date.
TRIPS = T.StructType(TOLL_TXNS.fields + [T.StructField("trip_date", T.DateType(), True)])
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

# Accepted trips exported to the document store, one document each.
QUALIFIED_TRIPS = _struct(
    ("doc_id", T.StringType()),
    ("txn_id", T.LongType()),
    ("tag_id", T.StringType()),
    ("exit_plaza_id", T.StringType()),
    ("exit_ts", TS),
    ("posted_ts", TS),
)

FLAG_COLUMNS = [f"travelled_{k}" for k in range(1, 8)]

# Seven-day travel grids appended by daily runs.
WEEK_FLAGS = _struct(
    ("tag_id", T.StringType()),
    ("plaza_id", T.StringType()),
    ("as_of", T.DateType()),
    *[(c, T.IntegerType()) for c in FLAG_COLUMNS],
    ("daily_pass", T.IntegerType()),
)

# Per-tag history statistics.
TAG_HISTORY_STATS = _struct(
    ("tag_id", T.StringType()),
    ("unique_days", T.LongType()),
    ("min_days", T.IntegerType()),
    ("max_days", T.IntegerType()),
    ("computed_on", T.DateType()),
)

# Per tag and plaza trip counts and discount flag.
PLAZA_DISCOUNT_FLAGS = _struct(
    ("tag_id", T.StringType()),
    ("plaza_id", T.StringType()),
    ("discount_applied", T.IntegerType()),
    ("trip_count", T.LongType()),
    ("day_count", T.LongType()),
)

# The plaza list.
TOLL_PLAZAS = _struct(
    ("plaza_id", T.StringType()),
    ("plaza_name", T.StringType()),
    ("highway_code", T.StringType()),
    ("direction", T.StringType()),
    ("lane_count", T.IntegerType()),
    ("opened_on", T.DateType()),
    ("is_active", T.BooleanType()),
)

LAG_COLUMNS = [f"lag_{k}" for k in range(1, 8)]

# Labelled training rows: the first twelve trip columns, the label, the
# anchor date and the seven lag flags.
TRAINING_ROWS = T.StructType(
    TOLL_TXNS.fields[:12]
    + [
        T.StructField("event", T.IntegerType(), True),
        T.StructField("anchor_date", T.DateType(), True),
    ]
    + [T.StructField(c, T.IntegerType(), True) for c in LAG_COLUMNS]
)
TRAINING_COLUMNS = [f.name for f in TRAINING_ROWS.fields]

# Pass probabilities per tag and plaza.
SCORES = _struct(
    ("tag_id", T.StringType()),
    ("plaza_id", T.StringType()),
    ("probability", T.DoubleType()),
)

TABLES = {
    "toll_txns": TOLL_TXNS,
    "qualified_trips": QUALIFIED_TRIPS,
    "week_flags": WEEK_FLAGS,
    "tag_history_stats": TAG_HISTORY_STATS,
    "plaza_discount_flags": PLAZA_DISCOUNT_FLAGS,
    "toll_plazas": TOLL_PLAZAS,
}
