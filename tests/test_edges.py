"""Edge cases the jobs must handle: windows without trips, skipping every anchor, missing run dates."""

from __future__ import annotations

import pytest

from tripcast import schema as S
from tripcast.catalog import cohort, training
from tripcast.catalog import common as K
from tripcast.plans import jobs as J


def names_and_types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_window_without_trips_gives_no_rows_and_the_schema(spark, small_dir):
    rows = training.training_set(spark, small_dir, window=("2024-01-01", "2024-01-07"))
    assert rows.count() == 0
    assert names_and_types(rows.schema) == names_and_types(S.TRAINING_ROWS)


def test_skipping_every_anchor_leaves_nothing(spark, small_dir):
    dates = cohort.anchor_dates(spark, small_dir)
    n = dates.count()
    assert [r.position for r in dates.orderBy("position").collect()] == list(range(1, n + 1))
    assert cohort.anchor_dates(spark, small_dir, skip_latest=n).count() == 0
    trips = K.trips(spark, small_dir)
    assert J.training_set(trips, K.PLAZA, *K.WINDOW, skip_latest=n).count() == 0


def test_negative_skip_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        cohort.anchor_dates(spark, small_dir, skip_latest=-1)


def test_backtest_refuses_a_reversed_range(spark, small_dir):
    with pytest.raises(ValueError):
        J.score_backtest(K.trips(spark, small_dir), K.table(spark, small_dir, "toll_plazas"), "2025-05-02", "2025-05-01", K.HISTORY_START)
