"""One logistic model for each plaza, drawn towards weights that all plazas share.

Every fit is a penalised maximum likelihood found by Newton's method. A step needs only the sums of slopes and
curvatures over a plaza's examples, which Spark adds up for all plazas in one pass. The weights themselves, a few
numbers per listed plaza, are kept on the driver between passes.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import STANDARD_MODEL
from tripcast.functions.model import stale_flag, standard_density_ratio

FEATURES = ["unique_days_share", "stale", *S.FLAG_COLUMNS, "daily_pass", "discount_applied"]
PASSES = 100
CLOSE = 1e-10


def reference_weights() -> np.ndarray:
    """The standard model's weights in the order of ``FEATURES``."""
    flags = dict(STANDARD_MODEL.flag_weights)
    return np.array([STANDARD_MODEL.density_weight, STANDARD_MODEL.stale_weight, *(flags[c] for c in FEATURES[2:])])


def plaza_patterns(examples: DataFrame) -> DataFrame:
    """Backtest examples counted (``n``) by plaza, model inputs and outcome; those that lack an input are left out."""
    given = examples.withColumns({"unique_days_share": standard_density_ratio(), "stale": stale_flag()})
    return given.groupBy("plaza_id", *FEATURES, "passed").agg(F.count(F.lit(1)).alias("n")).dropna(subset=[*FEATURES, "passed"])


def newton_sums(patterns: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, slope and curvature of each ``group`` at its weights: one pass, one row per group."""
    known = patterns.sparkSession.createDataFrame(
        [(g, *map(float, w)) for g, w in weights.items()], "group string, " + ", ".join(f"w_{c} double" for c in FEATURES)
    )
    z = sum((F.col(f"w_{c}") * F.col(c) for c in FEATURES), F.lit(0.0))
    # log(1 + exp(z)) without overflow.
    soft = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))
    p = 1 / (1 + F.exp(-F.col("z")))
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    rows = (
        patterns.join(known, "group")
        .withColumn("z", z)
        .withColumns({"fit": F.col("n") * (F.col("passed") * F.col("z") - soft), "rest": F.col("n") * (F.col("passed") - p), "spread": F.col("n") * p * (1 - p)})
        .groupBy("group")
        .agg(
            F.sum("fit").alias("fit"),
            F.array(*(F.sum(F.col("rest") * F.col(c)) for c in FEATURES)).alias("slope"),
            F.array(*(F.sum(F.col("spread") * F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs)).alias("curve"),
        )
        .collect()
    )
    out = {}
    for r in rows:
        curve = np.zeros((len(FEATURES), len(FEATURES)))
        for (i, j), v in zip(pairs, r["curve"], strict=True):
            curve[i, j] = curve[j, i] = v
        out[r["group"]] = r["fit"], np.array(r["slope"]), curve
    return out


def drawn_fits(patterns: DataFrame, groups: list[str], centre: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of each ``group`` that maximise its log-likelihood less half their squared distance from ``centre``.

    The maximum is unique, so ``start`` only decides how many passes it takes. A step that lowers a group's value is halved until it no longer does.
    """
    best = {g: (-np.inf, start, np.zeros(len(start))) for g in groups}  # value, weights, step from there
    trial = {g: start for g in groups}
    for _ in range(PASSES):
        if not trial:
            return {g: w for g, (_, w, _) in best.items()}
        sums = newton_sums(patterns, trial)
        following = {}
        for g, w in trial.items():
            fit, slope, curve = sums[g]
            away = w - centre
            value = fit - away @ away / 2
            at, origin, step = best[g]
            # Close to the maximum, rounding can make a good step look slightly worse.
            if value >= at - 1e-12 * abs(value):
                step = np.linalg.solve(curve + np.eye(len(w)), slope - away)
                best[g] = value, w, step
                origin = w
            else:
                step = step / 2
                best[g] = at, origin, step
            if np.abs(step).max() > CLOSE:
                following[g] = origin + step
        trial = following
    raise RuntimeError(f"no maximum after {PASSES} passes for {sorted(trial)}")


def plaza_models(patterns: DataFrame) -> DataFrame:
    """(plaza_id, feature, weight, common_weight, examples) fitted on :func:`plaza_patterns`.

    The common weights are fitted on all examples and drawn towards the standard model's; each plaza's are fitted on
    its own examples and drawn towards the common ones, so they move away only as far as its traffic supports it.
    The patterns are read once per pass: store them first.
    """
    sizes = {r["plaza_id"]: r["n"] for r in patterns.groupBy("plaza_id").agg(F.sum("n").alias("n")).collect()}
    rows = []
    if sizes:
        fixed = reference_weights()
        common = drawn_fits(patterns.withColumn("group", F.lit("all")), ["all"], fixed, np.zeros(len(fixed)))["all"]
        fits = drawn_fits(patterns.withColumn("group", F.col("plaza_id")), sorted(sizes), common, common)
        rows = [
            (plaza, name, float(w), float(c), sizes[plaza])
            for plaza, own in fits.items()
            for name, w, c in zip(FEATURES, own, common, strict=True)
        ]
    return patterns.sparkSession.createDataFrame(
        rows, "plaza_id string, feature string, weight double, common_weight double, examples long"
    )
