"""Refit the standard model week by week and compare each fit with the fixed weights on the week that follows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.functions import STANDARD_MODEL, run_date
from tripcast.functions.model import stale_flag, standard_density_ratio
from tripcast.plans.model import apply_lag_weights, fit_lag_weights
from tripcast.sources import commits as CM

INPUTS = ["density", "stale", *S.FLAG_COLUMNS, "daily_pass", "discount_applied"]
VERSIONS = (
    T.StructType()
    .add("version", T.StringType())
    .add("trained_from", T.DateType())
    .add("trained_to", T.DateType())
    .add("feature", T.StringType())
    .add("weight", T.DoubleType())
)


def example_patterns(examples: DataFrame) -> DataFrame:
    """Backtest examples counted (``n``) by run date, model inputs, outcome and the fixed model's ``reference``.

    ``density`` is travel days over days since the first trip. The inputs take
    few values, so this is far smaller than the examples.
    """
    given = examples.withColumns(
        {"density": standard_density_ratio(), "stale": stale_flag(), "reference": STANDARD_MODEL.probability()}
    )
    return given.groupBy("as_of", *INPUTS, "reference", "passed").agg(F.count(F.lit(1)).alias("n"))


def fitted_version(patterns: DataFrame, models_dir: str, first: dt.date, week: dt.date) -> DataFrame:
    """Weights of the version trained on ``first`` up to the day before ``week``; fitted and saved if it is new."""
    spark, version, last = patterns.sparkSession, f"before-{week}", week - dt.timedelta(days=1)
    if version not in CM.committed_slices(spark, models_dir, T.StringType()):
        seen = patterns.where(F.col("as_of").between(F.lit(first), F.lit(last))).withColumnRenamed("passed", "event")
        if seen.isEmpty():
            weights = spark.createDataFrame([(c, 0.0) for c in INPUTS], "feature string, weight double")
        else:
            weights = fit_lag_weights(seen, INPUTS, count="n")
        named = weights.select(
            F.lit(version).alias("version"), F.lit(first).alias("trained_from"), F.lit(last).alias("trained_to"), "feature", "weight"
        )
        attempt = CM.new_attempt()
        CM.write_attempt(named, models_dir, attempt)
        CM.commit(spark, models_dir, attempt, [version], T.StringType())
    return CM.read_committed_slices(spark, models_dir, VERSIONS, T.StringType(), only=version).select("feature", "weight")


def weekly_refit(patterns: DataFrame, models_dir: str, first, weeks: Sequence) -> DataFrame:
    """Log loss and Brier score of the fixed and the refitted model on each week of :func:`example_patterns`.

    Each week is scored by the weights saved below ``models_dir`` that were
    fitted on all run dates from ``first`` to the day before it.
    """
    scored = []
    for start in map(run_date, weeks):
        week = patterns.where(F.col("as_of").between(F.lit(start), F.lit(start + dt.timedelta(days=6))))
        refit = apply_lag_weights(week, fitted_version(patterns, models_dir, run_date(first), start))
        for name, rows in (("reference", week.withColumn("probability", F.col("reference"))), ("refit", refit)):
            scored.append(rows.select(F.lit(start).alias("week_start"), F.lit(name).alias("model"), "n", "passed", "probability"))
    every = scored[0]
    for rows in scored[1:]:
        every = every.union(rows)
    hit = F.when(F.col("passed") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return every.groupBy("week_start", "model").agg(
        F.sum("n").alias("examples"),
        F.sum(F.col("n") * F.col("passed")).alias("positives"),
        (F.sum(-F.log(hit) * F.col("n")) / F.sum("n")).alias("log_loss"),
        (F.sum((F.col("probability") - F.col("passed")) ** 2 * F.col("n")) / F.sum("n")).alias("brier"),
    )
