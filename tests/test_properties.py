"""Laws the jobs must keep whatever the data: no dependence on order or partitioning, no look-ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripcast.catalog import common as K
from tripcast.operators.cohort import label_cohort
from tripcast.operators.trips import prepare_trips
from tripcast.plans import jobs as J

WINDOW = K.WINDOW
H = K.HISTORY_START


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return K.txns(spark, os.path.join(data_root, "odd")).cache()


def test_order_and_partitioning_change_nothing(spark, raw):
    shuffled = raw.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a = J.cohort_features(prepare_trips(raw), None, *WINDOW, H)
    b = J.cohort_features(prepare_trips(shuffled), None, *WINDOW, H)
    assert rows(a) == rows(b)
    ta = J.training_set(prepare_trips(raw), K.PLAZA, *WINDOW)
    tb = J.training_set(prepare_trips(raw.coalesce(1)), K.PLAZA, *WINDOW)
    assert rows(ta) == rows(tb)


def test_features_never_look_past_the_anchor(spark, raw):
    trips = prepare_trips(raw)
    cohort = label_cohort(trips, K.PLAZA, *WINDOW).select("tag_id", "anchor_date")
    # Keep every trip of a non-cohort tag and, for cohort tags, only trips before their anchor day;
    # the cohort (labels and anchors) is rebuilt from the entering trips, which still decide it.
    full = J.cohort_features(trips, K.PLAZA, *WINDOW, H)
    before = trips.join(cohort, "tag_id", "left").where(
        F.col("anchor_date").isNull() | (F.col("trip_date") < F.col("anchor_date"))
    ).drop("anchor_date")
    entering = trips.where(F.col("entry_plaza_id") == K.PLAZA)
    trimmed = before.unionByName(entering).dropDuplicates(["txn_id"])
    cut = J.cohort_features(trimmed, K.PLAZA, *WINDOW, H)
    assert rows(full) == rows(cut)


def test_history_laws(spark, raw):
    feats = J.cohort_features(prepare_trips(raw), None, *WINDOW, H)
    bad = feats.where(
        (F.col("unique_days") > F.col("trip_count"))
        | (F.col("span_days") != F.col("max_days") - F.col("min_days"))
        | ((F.col("unique_days") > 0) & (F.col("min_days") < 1))
    )
    assert bad.count() == 0


def test_cohort_is_one_row_per_tag_with_anchor_in_window(spark, raw):
    c = label_cohort(prepare_trips(raw), K.PLAZA, *WINDOW)
    assert c.count() == c.select("tag_id").distinct().count()
    w1, w2 = (dt.date.fromisoformat(str(d)) for d in WINDOW)
    assert c.where(~F.col("anchor_date").between(F.lit(w1), F.lit(w2))).count() == 0


def test_one_plaza_never_depends_on_another(spark, raw):
    trips = prepare_trips(raw)
    other = trips.where(F.col("exit_plaza_id") != "004101")
    only = trips.where(F.col("exit_plaza_id") == "004101")
    g_all = J.plaza_week_grid(trips, "2025-05-26").where(F.col("plaza_id") == "004101")
    g_one = J.plaza_week_grid(only, "2025-05-26")
    assert rows(g_all) == rows(g_one)
    assert other.count() > 0
