"""Sketch-based monitoring within its stated error, heavy hitters, and the fitted lag model."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.catalog import common as K
from tripcast.catalog import features, monitoring, scoring, training
from tripcast.functions import STANDARD_MODEL
from tripcast.operators.monitoring import daily_plaza_tags
from tripcast.plans.jobs import backtest_examples


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_tags_within_bounds(spark, tables):
    approx = monitoring.approx_daily_plaza_tags(spark, tables)
    exact = daily_plaza_tags(K.trips(spark, tables))
    rows = approx.join(exact, ["trip_date", "plaza_id"]).collect()
    assert len(rows) == exact.count() == approx.count()
    errs = [abs(r.approx_tags - r.tags) / r.tags for r in rows]
    assert all(r.trips == r["trips"] for r in rows)
    assert all(1 <= r.approx_tags <= r.trips for r in rows)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_recency_quantiles_within_rank_error(spark, tables):
    values = sorted(r.min_days for r in features.trip_recency(spark, tables).collect())
    n = len(values)
    out = monitoring.approx_recency_quantiles(spark, tables).collect()
    assert [r.quantile for r in out] == [0.5, 0.9, 0.99]
    for r in out:
        lo = sum(v < r.min_days for v in values)
        hi = sum(v <= r.min_days for v in values)
        assert lo - 0.01 * n <= r.quantile * n <= hi + 0.01 * n
        assert r.stale_share == pytest.approx(sum(v > 15 for v in values) / n)


def test_heavy_hitters_hold_every_large_tag(spark, tables):
    trips = K.trips(spark, tables)
    n = trips.count()
    counts = {r.tag_id: r.c for r in trips.groupBy("tag_id").agg(F.count("*").alias("c")).collect()}
    got = {r.tag_id: r.approx_trips for r in monitoring.heavy_hitter_tags(spark, tables).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(c - counts[t]) <= 0.001 * n for t, c in got.items())


def newton_fit(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Maximum-likelihood logistic weights without intercept, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess + 1e-12 * np.eye(len(w)), grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_fitted_weights_match_a_direct_fit(spark, tables):
    rows = K.trips(spark, tables)
    stacked = training.training_set_windows(spark, tables).select("event", *[f"lag_{k}" for k in range(1, 8)]).collect()
    x = np.array([[r[f"lag_{k}"] for k in range(1, 8)] for r in stacked], dtype=float)
    y = np.array([r.event for r in stacked], dtype=float)
    expected = newton_fit(x, y)
    p = 1 / (1 + np.exp(-x @ expected))
    if np.max(np.abs(x.T @ (y - p))) > 1e-6 or np.max(np.abs(expected)) > 20:
        pytest.skip("a lag flag separates the labels; the weights have no finite maximiser")
    got = {r.feature: r.weight for r in training.fit_pass_model(spark, tables).collect()}
    assert rows is not None
    for k in range(1, 8):
        assert got[f"lag_{k}"] == pytest.approx(expected[k - 1], abs=1e-4)


def test_scored_training_rows_without_lags_are_even(spark, tables):
    out = training.score_training_rows(spark, tables)
    rows = training.training_set(spark, tables).select("tag_id", *[f"lag_{k}" for k in range(1, 8)])
    joined = out.join(rows, "tag_id").collect()
    assert len(joined) == out.count()
    for r in joined:
        if not any(r[f"lag_{k}"] for k in range(1, 8)):
            assert r.probability == 0.5
        assert 0 < r.probability < 1 and not math.isnan(r.probability)


def test_weekly_refit_matches_a_direct_fit(spark, tables):
    week = dt.date(2025, 5, 19)
    trips = K.staged_trips(spark, tables, "refit_test")
    plazas = K.table(spark, tables, "toll_plazas")
    examples = backtest_examples(trips, plazas, "2025-04-01", "2025-05-25", K.HISTORY_START).toPandas()
    flags = [*S.FLAG_COLUMNS, "daily_pass", "discount_applied"]
    x = np.column_stack([examples.unique_days / examples.max_days, examples.min_days > 15, examples[flags]]).astype(float)
    y, late = examples.passed.to_numpy(float), (examples.as_of >= week).to_numpy()
    weights = newton_fit(x[~late], y[~late])
    fixed = np.array([4.4259, -1.962858, *(w for _, w in STANDARD_MODEL.flag_weights)])
    got = {r.model: r for r in scoring.weekly_model_refit(spark, tables, [week]).collect()}
    for model, w in (("reference", fixed), ("refit", weights)):
        p = 1 / (1 + np.exp(-x[late] @ w))
        assert (got[model].examples, got[model].positives) == (late.sum(), y[late].sum())
        assert got[model].log_loss == pytest.approx(-np.log(np.where(y[late] == 1, p, 1 - p)).mean(), rel=1e-6)
        assert got[model].brier == pytest.approx(((p - y[late]) ** 2).mean(), rel=1e-6)
