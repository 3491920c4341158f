"""Scores turned into probabilities that agree with observed pass rates, by a mapping that never falls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.commits import commit, committed_slices, new_attempt, read_committed_slices, write_attempt

MAPPING = "score double, calibrated double"
DIGITS = 9
#: Scores are looked up among the mapping's steps in their own part of this many.
BANDS = 1000


def fit_mapping(spark: SparkSession, examples: DataFrame) -> DataFrame:
    """(score, calibrated): the steps of the rising mapping with the least squared error against ``passed``.

    ``examples`` has probability and passed. Equal scores are counted first, so the fit sees each score once. A score
    between two steps takes the lower one's value, see :func:`calibrate`.
    """
    scored = examples.where("probability is not null").groupBy(F.round("probability", DIGITS).alias("score"))
    counted = scored.agg(F.avg("passed").alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if counted.isEmpty():
        return spark.createDataFrame([], MAPPING)
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n").fit(counted)
    # Two steps for each run of scores with one value.
    return spark.createDataFrame([(float(s), float(c)) for s, c in zip(model.boundaries, model.predictions, strict=True)], MAPPING)


def saved_mapping(spark: SparkSession, out: str, learned_until: dt.date, examples: Callable[[], DataFrame]) -> DataFrame:
    """The mapping of this name below ``out``; fitted and saved first if there is none, so that it is fitted once."""
    if learned_until not in committed_slices(spark, out, T.DateType()):
        attempt = new_attempt()
        write_attempt(fit_mapping(spark, examples()), out, attempt)
        commit(spark, out, attempt, [learned_until], T.DateType())
    schema = T.StructType.fromDDL(MAPPING)
    return read_committed_slices(spark, out, schema, T.DateType(), only=learned_until)


def calibrate(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """``scores`` with ``calibrated``: the value of the highest step not above its probability, else of the lowest.

    NULL where the probability is, or if the mapping is empty. The steps are gathered by band with the last one
    before it, so a row looks only at those of its band.
    """
    band = F.floor(F.col("score") * BANDS)
    steps = F.struct("score", "calibrated")
    held = mapping.groupBy(band.alias("band")).agg(F.array_sort(F.collect_list(steps)).alias("steps"))
    every = mapping.sparkSession.range(BANDS + 1).withColumnRenamed("id", "band").join(held, "band", "left")
    # One row for each band.
    order = Window.orderBy("band")
    before = F.last(F.element_at("steps", -1), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.col("steps")[0], ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = every.select("band", F.coalesce("steps", F.array().cast("array<struct<score: double, calibrated: double>>")).alias("steps"), F.coalesce(before, after)["calibrated"].alias("else"))
    rounded = F.round("probability", DIGITS)
    rows = scores.withColumn("band", F.floor(rounded * BANDS)).join(every, "band", "left")
    below = F.filter("steps", lambda x: x["score"] <= rounded)
    value = F.when(F.size(below) > 0, F.element_at(below, -1)["calibrated"]).otherwise(F.col("else"))
    return rows.withColumn("calibrated", F.when(F.col("probability").isNotNull(), value)).drop("band", "steps", "else")
