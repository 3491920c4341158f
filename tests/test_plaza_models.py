"""Models of single plazas against a direct fit. All examples are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tripcast import schema as S
from tripcast.plans import plaza_models as PM

COLUMNS = "plaza_id string, unique_days long, min_days int, max_days int, " + ", ".join(f"{c} int" for c in [*S.FLAG_COLUMNS, "daily_pass", "discount_applied", "passed"])


def direct_fit(x, y, centre):
    """Steps under an upper bound of the curvature: slow, but every one goes uphill."""
    w, bound = centre.copy(), np.linalg.inv(x.T @ x / 4 + np.eye(len(centre)))
    for _ in range(200_000):
        slope = x.T @ (y - 1 / (1 + np.exp(-x @ w))) - (w - centre)
        if np.abs(slope).max() < 1e-10:
            break
        w = w + bound @ slope
    return w


def made_up(rng, plaza, n, passes):
    days = rng.integers(1, 40, n)
    flags = rng.integers(0, 2, (n, 9))
    return [(plaza, int(rng.integers(1, m + 1)), int(rng.integers(1, m + 1)), int(m), *map(int, f), int(rng.random() < passes)) for m, f in zip(days, flags, strict=True)]


def test_weights_equal_a_direct_fit(spark):
    rng = np.random.default_rng(3)
    # The last two are hard on a fit: one example, and a plaza that nobody passed.
    rows = [*made_up(rng, "busy", 900, 0.3), *made_up(rng, "quiet", 12, 0.5), *made_up(rng, "one", 1, 1.0), *made_up(rng, "never", 300, 0.0)]
    odd = [("busy", 1, 1, 0, *[0] * 9, 1), ("busy", 3, 1, 9, None, *[0] * 8, 1)]  # inputs that give no score
    patterns = PM.plaza_patterns(spark.createDataFrame(rows + odd, COLUMNS)).cache()
    got = {(r.plaza_id, r.feature): r for r in PM.plaza_models(patterns).collect()}

    x = np.array([[r[1] / r[3], r[2] > 15, *r[4:13]] for r in rows], float)
    y, plaza = np.array([r[13] for r in rows], float), np.array([r[0] for r in rows])
    common = direct_fit(x, y, PM.reference_weights())
    assert len(got) == 4 * len(PM.FEATURES)
    for name in ("busy", "quiet", "one", "never"):
        at = plaza == name
        own = direct_fit(x[at], y[at], common)
        for feature, w, c in zip(PM.FEATURES, own, common, strict=True):
            row = got[name, feature]
            assert (row.weight, row.common_weight, row.examples) == (pytest.approx(w, abs=1e-8), pytest.approx(c, abs=1e-8), at.sum())


def test_no_examples_give_no_models(spark):
    assert PM.plaza_models(PM.plaza_patterns(spark.createDataFrame([], COLUMNS))).isEmpty()
