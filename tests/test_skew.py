"""Jobs on a table where one tag holds a third of all rows, against their expected-result SQL.

The table is built by the test from the small tables: the earliest third of the
transactions are given one made-up fleet tag; the other tables are copied as they are.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

FLEET_TAG = "F1EE70000000000000AB"  # made up for the test
TABLES = ("toll_txns", "qualified_trips", "week_flags", "tag_history_stats", "plaza_discount_flags", "toll_plazas")
JOBS = [
    "label_cohort",
    "latest_trip_per_tag",
    "last_trip_before",
    "training_set_windows",
    "cohort_features",
    "plaza_scores_from_trips",
    "trip_frequency",
    "plaza_pair_flows",
]


@pytest.fixture(scope="module")
def skewed_dir(small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES[1:]:
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    table = pq.read_table(os.path.join(small_dir, "toll_txns.parquet"))
    frame = table.to_pandas()
    order = frame.sort_values(["txn_id", "posted_ts"]).index
    heavy = order[: len(frame) // 3]
    frame.loc[heavy, "tag_id"] = FLEET_TAG
    pq.write_table(
        pa.Table.from_pandas(frame, schema=table.schema, preserve_index=False),
        os.path.join(out, "toll_txns.parquet"),
    )
    return out


def test_one_tag_holds_a_third(spark, skewed_dir):
    df = spark.read.parquet(os.path.join(skewed_dir, "toll_txns.parquet"))
    assert df.where(df.tag_id == FLEET_TAG).count() * 3 >= df.count() - 2


def test_the_fleet_tag_is_a_heavy_hitter(spark, skewed_dir):
    from tripcast.catalog import common as K
    from tripcast.catalog import monitoring

    trips = K.trips(spark, skewed_dir)
    n = trips.count()
    exact = trips.where(trips.tag_id == FLEET_TAG).count()
    got = {r.tag_id: r.approx_trips for r in monitoring.heavy_hitter_tags(spark, skewed_dir).collect()}
    assert abs(got[FLEET_TAG] - exact) <= 0.001 * n
