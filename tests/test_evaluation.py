"""The jobs that judge scores and cohorts, on made-up rows worked by hand and against the daily jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixture as FX
from tripcast.operators.cohort import tag_reactivation
from tripcast.operators.monitoring import plaza_pair_flows
from tripcast.operators.trips import prepare_trips
from tripcast.plans import jobs as J

DAYS = [FX.RUN_DATE + dt.timedelta(days=i) for i in range(-2, 2)]


def test_ranking_counts_ties_half_and_tells_close_scores_apart(spark):
    scores = [
        ("A", 0.1, 0), ("A", 0.4, 1), ("A", 0.4, 0), ("A", 0.9, 1), ("A", None, 1),
        ("B", 0.2, 1), ("B", 1.0, 1),
        ("C", 0.50001, 0), ("C", 0.50002, 1), ("C", 0.50003, 0),
    ]
    got = {r.plaza_id: r for r in J.auc_by_plaza(spark.createDataFrame(scores, "plaza_id string, probability double, passed int")).collect()}
    assert {p: (r.rows, r.positives, r.auc) for p, r in got.items()} == {"A": (4, 2, 0.875), "B": (2, 2, None), "C": (3, 1, 0.5)}
    assert got["A"].brier == pytest.approx((0.01 + 0.36 + 0.16 + 0.01) / 4)


def test_flows_count_trips_and_tags_of_a_pair(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in plaza_pair_flows(prepare_trips(FX.txns(spark))).collect()}
    assert got[dt.date(2017, 3, 25), "002001", "002001"] == (2, 1, 20.0)
    assert got[dt.date(2017, 3, 28), "002002", "002002"] == (1, 1, 20.0)
    assert got[dt.date(2017, 3, 30), "002001", "002002"] == (1, 1, 20.0)
