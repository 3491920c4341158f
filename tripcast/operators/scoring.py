"""Joining stored feature collections and scoring them.

The stored grid, history and discount collections are appended by daily
runs, so tags may carry padding and pairs may repeat with conflicting values.
Joins keep every combination; :func:`plaza_scores` then keeps the highest
probability per tag and plaza.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import INLINE_MODEL, STANDARD_MODEL, LogisticModel, trim_tag
from tripcast.functions.model import inline_density_ratio, stale_flag, standard_density_ratio


def with_trimmed_tags(df: DataFrame) -> DataFrame:
    """The frame with ``tag_id`` trimmed of leading and trailing spaces."""
    return df.withColumn("tag_id", trim_tag("tag_id"))


def join_features(grid: DataFrame, history: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every combination of a grid row, a history row of its tag and a discount row of its tag and plaza.

    Tags are trimmed on all three sides; plaza codes compare as exact text.
    Values, NULLs included, are copied unchanged.
    """
    g = with_trimmed_tags(grid).select("tag_id", "plaza_id", "as_of", *S.FLAG_COLUMNS, "daily_pass")
    h = with_trimmed_tags(history).select("tag_id", "unique_days", "min_days", "max_days")
    d = with_trimmed_tags(discounts).select("tag_id", "plaza_id", "discount_applied")
    return g.join(h, "tag_id").join(d, ["tag_id", "plaza_id"])


def listed_plazas(plazas: DataFrame) -> DataFrame:
    """Distinct plaza codes of the plaza list (a listed-twice plaza counts once)."""
    return plazas.select("plaza_id").where(F.col("plaza_id").isNotNull()).distinct()


def at_listed_plazas(df: DataFrame, plazas: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``plaza_id`` is in the plaza list."""
    return df.join(listed_plazas(plazas), "plaza_id", "left_semi")


def known_plaza_pairs(grid: DataFrame, history: DataFrame, discounts: DataFrame, plazas: DataFrame) -> DataFrame:
    """Distinct (tag, listed plaza) pairs having a grid row, a history row and a discount row.

    Semi joins only: no pair is ever formed from a tag and a plaza that did
    not occur together in the grid.
    """
    pairs = with_trimmed_tags(grid).select("tag_id", "plaza_id").distinct()
    tags = with_trimmed_tags(history).select("tag_id")
    disc = with_trimmed_tags(discounts).select("tag_id", "plaza_id")
    return (
        at_listed_plazas(pairs, plazas)
        .join(tags, "tag_id", "left_semi")
        .join(disc, ["tag_id", "plaza_id"], "left_semi")
        .select("tag_id", "plaza_id")
    )


def score(features: DataFrame, model: LogisticModel = STANDARD_MODEL) -> DataFrame:
    """``features`` with a ``probability`` column from ``model``.

    With the standard model the probability is NULL when ``max_days`` is 0 or
    any input other than ``min_days`` is NULL; a NULL ``min_days`` is not stale.
    """
    return features.withColumn("probability", model.probability())


def score_standard(joined: DataFrame) -> DataFrame:
    """The standard model on every joined feature combination, duplicates kept."""
    return score(joined, STANDARD_MODEL).select("tag_id", "plaza_id", "as_of", "probability")


def best_score_per_pair(scored: DataFrame) -> DataFrame:
    """The highest probability per (tag, plaza); NULL only when all are NULL."""
    return scored.groupBy("tag_id", "plaza_id").agg(F.max("probability").alias("probability"))


def plaza_scores(grid: DataFrame, history: DataFrame, discounts: DataFrame, plazas: DataFrame) -> DataFrame:
    """One standard-model probability per (tag, listed plaza) found in all three collections.

    It is the highest over all combinations of stored rows, NULL only when all
    are NULL. The model adds a part from each collection and its link only
    rises, so each collection is reduced to its best part per key before the
    join, whose size does not depend on how often runs appended to it.
    """
    m = STANDARD_MODEL
    on_grid = [*S.FLAG_COLUMNS, "daily_pass"]
    g = at_listed_plazas(with_trimmed_tags(grid), plazas).groupBy("tag_id", "plaza_id")
    g = g.agg(F.max(m.flags_term(on_grid)).alias("_grid"))
    h = with_trimmed_tags(history).groupBy("tag_id").agg(F.max(m.density_term() + m.stale_term()).alias("_history"))
    d = with_trimmed_tags(discounts).groupBy("tag_id", "plaza_id")
    d = d.agg(F.max(m.flags_term(["discount_applied"])).alias("_discount"))
    z = F.col("_history") + F.col("_grid") + F.col("_discount")
    joined = g.join(d, ["tag_id", "plaza_id"]).join(h, "tag_id")
    return joined.select("tag_id", "plaza_id", m.probability(z).alias("probability"))


def score_inline(features: DataFrame) -> DataFrame:
    """The inline model with its density and stale terms exposed next to ``z`` and the probability."""
    m = INLINE_MODEL
    return features.select(
        *[c for c in ("plaza_id", "tag_id") if c in features.columns],
        m.density_term().alias("density_term"),
        m.stale_term().alias("stale_term"),
        m.z().alias("z"),
        m.probability().alias("probability"),
    )


def travel_density(stats: DataFrame) -> DataFrame:
    """Density of travel since the first trip, in the standard (real) and inline (integer) forms."""
    s = with_trimmed_tags(stats)
    return s.select(
        "tag_id",
        "computed_on",
        (F.lit(100.0) * standard_density_ratio()).alias("density"),
        (F.lit(100) * inline_density_ratio()).cast("long").alias("density_int"),
    )


def stale_tags(stats: DataFrame, threshold: int = 15) -> DataFrame:
    """Each stored history row with ``stale = 1`` when ``min_days > threshold``; NULL is not stale."""
    s = with_trimmed_tags(stats)
    return s.select("tag_id", "computed_on", "min_days", stale_flag("min_days", threshold).cast("int").alias("stale"))


def latest_grid_per_pair(grid: DataFrame) -> DataFrame:
    """One stored grid row per (tag, plaza), taken whole from the most recent run.

    Among rows of that run the one with the highest flags is kept, so the
    choice is deterministic; all fields come from a single stored row.
    """
    g = with_trimmed_tags(grid)
    cols = ["tag_id", "plaza_id", "as_of", *S.FLAG_COLUMNS, "daily_pass"]
    order = F.struct("as_of", *S.FLAG_COLUMNS, "daily_pass")
    best = g.groupBy("tag_id", "plaza_id").agg(F.max_by(F.struct(*cols), order).alias("_g"))
    return best.select(*[F.col(f"_g.{c}").alias(c) for c in cols])


__all__ = [
    "best_score_per_pair",
    "join_features",
    "known_plaza_pairs",
    "latest_grid_per_pair",
    "at_listed_plazas",
    "listed_plazas",
    "plaza_scores",
    "score",
    "score_inline",
    "score_standard",
    "stale_tags",
    "travel_density",
    "with_trimmed_tags",
]
