"""Fitting lag-flag weights on stacked training rows and applying them.

The seven lag flags take at most 2**7 value combinations, so the rows are
first counted per (flag pattern, label); the logistic regression then fits on
those weighted patterns. The likelihood is the same as over the raw rows, and
the fit costs the same whatever the number of training rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S


def fit_lag_weights(
    rows: DataFrame, features: list[str] | None = None, max_iter: int = 200, count: str | None = None
) -> DataFrame:
    """Weights ``w_k`` of ``1 / (1 + exp(-sum w_k * lag_k))`` maximising the label likelihood.

    No intercept and no penalty, as in the fixed models. Returns one row per
    feature with its weight. A flag that separates the labels has no finite
    maximiser; its weight is then whatever the optimiser stops at. ``count`` names a column with how many
    examples each row stands for.
    """
    cols = features or S.LAG_COLUMNS
    patterns = rows.groupBy(*cols, "event").agg(F.sum(F.col(count) if count else F.lit(1)).cast("double").alias("weight"))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(
        patterns.withColumn("label", F.col("event").cast("double"))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        fitIntercept=False,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=1e-12,
    )
    model = lr.fit(data)
    weights = [float(w) for w in model.coefficients.toArray()]
    spark = rows.sparkSession
    return spark.createDataFrame(list(zip(cols, weights)), "feature string, weight double")


def apply_lag_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` with ``probability = 1 / (1 + exp(-z))``, ``z`` the weighted sum of the lag flags.

    The weights are a handful of model parameters, read once on the driver and
    inlined as literals, so scoring stays a plain projection.
    """
    w = {r["feature"]: float(r["weight"]) for r in weights.collect()}
    z = F.lit(0.0)
    for name, weight in w.items():
        z = z + F.lit(weight) * F.col(name).cast("double")
    return rows.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
