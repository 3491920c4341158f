"""The jobs on the hand-built twenty-trip table, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixture as FX
from tripcast.operators.cohort import label_cohort
from tripcast.operators.trips import prepare_trips
from tripcast.plans import jobs as J

D = dt.date


@pytest.fixture(scope="module")
def trips(spark):
    return prepare_trips(FX.txns(spark)).cache()


def flags(row, prefix="travelled_"):
    return "".join(str(row[f"{prefix}{k}"]) for k in range(1, 8))


COHORT = {
    # tag: recent_date, in_window, anchor_date, flags (newest first), discount,
    #      unique_days, trip_count, span_days, min_days, max_days, daily_pass, inline probability
    "T1": (D(2017, 3, 28), 1, D(2017, 3, 28), "1010001", 1.0, 5, 6, 17, 1, 18, 1, 0.261747),
    "T2": (D(2017, 3, 8), 0, D(2017, 3, 24), "0000000", 0.0, 1, 1, 0, 16, 16, 0, 0.587183),
    "T3": (D(2017, 3, 9), 0, D(2017, 3, 24), "0000000", 0.0, 1, 2, 0, 15, 15, 0, 0.5),
    "T4": (D(2017, 4, 2), 0, D(2017, 3, 24), "0000000", 0.0, 0, 0, 0, 0, 0, 0, 0.5),
    "T5": (D(2017, 3, 20), 0, D(2017, 3, 24), "0001000", 0.0, 1, 1, 0, 4, 4, 0, 0.5),
    "T6": (D(2017, 3, 30), 1, D(2017, 3, 30), "0000000", 0.0, 0, 0, 0, 0, 0, 0, 0.5),
    "T20": (D(2017, 3, 24), 1, D(2017, 3, 24), "1100000", 0.0, 2, 2, 1, 1, 2, 0, 0.978244),
}


def test_cohort_labels(trips):
    rows = {r.tag_id: r for r in label_cohort(trips, FX.PLAZA, *FX.WINDOW).collect()}
    assert set(rows) == set(COHORT)
    for tag, exp in COHORT.items():
        r = rows[tag]
        assert (r.recent_date, r.in_window, r.anchor_date) == exp[:3], tag


def test_accepted_cohort_loses_only_the_rejected_tag(trips):
    tags = {r.tag_id for r in label_cohort(trips, FX.PLAZA, *FX.WINDOW, accepted_negatives=True).collect()}
    assert tags == set(COHORT) - {"T5"}


def test_cohort_features_and_inline_scores(trips):
    feats = J.cohort_features(trips, FX.PLAZA, *FX.WINDOW, FX.HISTORY_START)
    rows = {r.tag_id: r for r in feats.collect()}
    scores = {r.tag_id: r.probability for r in J.cohort_scores(feats).collect()}
    assert set(rows) == set(COHORT)
    for tag, exp in COHORT.items():
        r = rows[tag]
        got = (
            flags(r), r.discount, r.unique_days, r.trip_count, r.span_days, r.min_days, r.max_days, r.daily_pass
        )
        assert got == exp[3:11], tag
        assert r.plaza_id == FX.PLAZA
        assert r.day_1 == (exp[2] - dt.timedelta(days=1)).isoformat()
        assert scores[tag] == pytest.approx(exp[11], abs=5e-7), tag


def test_all_plaza_features_hold_the_single_plaza_rows(trips):
    one = J.cohort_features(trips, FX.PLAZA, *FX.WINDOW, FX.HISTORY_START).collect()
    every = J.cohort_features(trips, None, *FX.WINDOW, FX.HISTORY_START)
    at_p = every.where(every.plaza_id == FX.PLAZA).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, at_p))


def test_week_grid_oldest_first(spark):
    grid = J.plaza_week_grid(FX.documents(spark), "2017-03-28T11:20:07.447+05:30").collect()
    got = {(r.tag_id, r.plaza_id): flags(r) for r in grid}
    assert got == {
        ("T1", "002001"): "1000101",
        ("T1", "002002"): "0000010",
        ("T20", "002001"): "0111000",
        ("T7", "002002"): "0000000",
        ("T8", "002009"): "0000001",
    }
    r = grid[0]
    assert [r[f"day_{k}"] for k in range(1, 8)] == [f"03/{d}/2017" for d in range(21, 28)]


def test_week_grid_needs_a_run_date(spark):
    with pytest.raises(ValueError):
        J.plaza_week_grid(FX.documents(spark), None)


def test_standard_scores_from_trips(spark, trips):
    rows = J.plaza_scores_from_trips(trips, FX.plazas(spark), FX.RUN_DATE, FX.HISTORY_START).collect()
    got = {(r.tag_id, r.plaza_id): r.probability for r in rows}
    assert set(got) == {("T1", "002001"), ("T1", "002002"), ("T20", "002001")}
    assert got[("T1", "002001")] == pytest.approx(0.844108, abs=5e-7)
    assert got[("T1", "002002")] == pytest.approx(0.846478, abs=5e-7)
    assert got[("T20", "002001")] == pytest.approx(0.942847, abs=5e-7)


TRAINING = {
    # tag: anchor_date, txn_id, event, lag flags
    "T1": (D(2017, 3, 28), 6, 1, "1010001"),
    "T2": (D(2017, 3, 24), 8, 0, "0000000"),
    "T3": (D(2017, 3, 24), 10, 0, "0000000"),
    "T6": (D(2017, 3, 30), 16, 0, "0000000"),
    "T20": (D(2017, 3, 24), 14, 1, "1100000"),
}


def test_training_rows(trips):
    rows = {r.tag_id: r for r in J.training_set(trips, FX.PLAZA, *FX.WINDOW).collect()}
    assert set(rows) == set(TRAINING)
    for tag, exp in TRAINING.items():
        r = rows[tag]
        assert (r.anchor_date, r.txn_id, r.event, flags(r, "lag_")) == exp, tag


def test_training_rows_skip_the_newest_anchors(trips):
    rows = J.training_set(trips, FX.PLAZA, *FX.WINDOW, skip_latest=2).collect()
    assert {r.tag_id for r in rows} == {t for t, e in TRAINING.items() if e[0] == D(2017, 3, 24)}


def test_stacked_windows_align_by_name(trips):
    starts = [D(2017, 3, 17), D(2017, 3, 24)]
    stacked = J.training_set_windows(trips, FX.PLAZA, starts)
    assert stacked.columns[0] == "window_start"
    latest = stacked.where(stacked.window_start == starts[1]).drop("window_start").collect()
    alone = J.training_set(trips, FX.PLAZA, *FX.WINDOW).collect()
    assert sorted(map(tuple, latest)) == sorted(map(tuple, alone))
