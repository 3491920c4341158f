"""Traffic and label monitoring: daily plaza counts, sketches, heavy hitters, cohort make-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import accepted, date_param
from tripcast.functions.model import stale_flag, standard_density_ratio
from tripcast.operators import cohort as C


def daily_plaza_tags(trips: DataFrame, number: Column | None = None) -> DataFrame:
    """Per (exit day, exit plaza): trips and distinct tags, exact.

    ``trips`` holds one row per ``txn_id`` (latest versions), so counting rows
    counts distinct transactions without a second distinct aggregation.
    ``number`` counts them where a row stands for several trips.
    """
    t = trips.where(F.col("exit_plaza_id").isNotNull())
    return t.groupBy("trip_date", F.col("exit_plaza_id").alias("plaza_id")).agg(
        (F.count(F.lit(1)) if number is None else number).alias("trips"),
        F.count_distinct("tag_id").alias("tags"),
    )


def plaza_pair_flows(trips: DataFrame) -> DataFrame:
    """Per (exit day, entry plaza, exit plaza): trips, distinct tags and mean travel minutes.

    The origin-destination view of the trips: the cohort reads entry plazas,
    the grids and discounts exit plazas, and this puts the two side by side.
    Trips without an entry or exit plaza are left out. ``avg_minutes`` is the
    mean of ``exit_ts - entry_ts`` in minutes over the group's trips whose
    entry is not after the exit (NULL when there is none); the difference is
    taken on zone-less wall-clock times. ``trips`` holds one row per
    ``txn_id``, so the trip count is a row count; the distinct-tag count is
    exact and aggregates by tag first, so a busy plaza pair spreads over tasks.
    """
    t = trips.where(F.col("entry_plaza_id").isNotNull() & F.col("exit_plaza_id").isNotNull())
    minutes = F.expr("timestampdiff(MICROSECOND, entry_ts, exit_ts)") / F.lit(60_000_000.0)
    return t.groupBy("trip_date", "entry_plaza_id", "exit_plaza_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("tag_id").alias("tags"),
        F.avg(F.when(F.col("entry_ts") <= F.col("exit_ts"), minutes)).alias("avg_minutes"),
    )


def approx_daily_plaza_tags(trips: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (exit day, exit plaza): exact trips and an HLL sketch estimate of distinct tags.

    The sketch (Apache DataSketches HLL, ``2 ** lg_config_k`` buckets) keeps
    the exact set while it is small and switches to buckets beyond that; its
    state per group never exceeds a few kilobytes, merges map-side, and with
    ``lg_config_k = 12`` the relative standard error is about 1.6%. The
    estimate is clamped to ``1 .. trips``. ``trips`` holds one row per
    ``txn_id``, so the trip count is a plain row count.
    """
    t = trips.where(F.col("exit_plaza_id").isNotNull())
    agg = t.groupBy("trip_date", F.col("exit_plaza_id").alias("plaza_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("tag_id", lg_config_k)).alias("_est"),
    )
    return agg.select(
        "trip_date",
        "plaza_id",
        "trips",
        F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("trips")).cast("long").alias("approx_tags"),
    )


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` (rank error about ``1 / accuracy`` of the count), one row each.

    Also ``stale_share``, the exact share of values above 15 days.
    """
    qs = list(quantiles)
    agg = values.agg(
        F.percentile_approx(column, qs, accuracy).alias("_q"),
        F.avg(F.when(F.col(column) > 15, 1.0).otherwise(0.0)).alias("stale_share"),
    )
    return agg.select(
        F.posexplode("_q").alias("_i", column), "stale_share"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col(column).cast("int").alias(column),
        "stale_share",
    )


def heavy_hitter_tags(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags carrying at least ``share`` of all trips, with their trip counts.

    Counts are exact and combined map-side, so even a tag holding a third of
    all trips costs one partial count per task. The total is a
    subquery inside the same plan, compared with every tag count.
    """
    counts = trips.groupBy("tag_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = trips.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_trips") >= F.lit(share) * total).select(
        "tag_id", F.col("approx_trips").cast("long").alias("approx_trips")
    )


def cohort_label_counts(trips: DataFrame, window_start, window_end) -> DataFrame:
    """Per entry plaza: cohort size, positives, negatives, late negatives and the accepted-cohort size.

    Both cohorts come from one grouping per (plaza, tag) of the entering
    trips: the latest in-window entry, the latest entry of any code and the
    latest accepted entry, so the trips are scanned and shuffled once.
    """
    w1, w2 = date_param(window_start), date_param(window_end)
    t = C.entering_trips(trips, None)
    per_tag = t.groupBy("plaza_id", "tag_id").agg(
        F.max(F.when(F.col("trip_date").between(w1, w2), F.col("trip_date"))).alias("_in"),
        F.max("trip_date").alias("_any"),
        F.max(F.when(accepted(), F.col("trip_date"))).alias("_acc"),
    )
    lapsed = F.col("_in").isNull()
    return per_tag.groupBy("plaza_id").agg(
        F.count(F.lit(1)).cast("long").alias("tags"),
        F.count("_in").cast("long").alias("positives"),
        F.sum(F.when(lapsed, 1).otherwise(0)).cast("long").alias("negatives"),
        F.sum(F.when(lapsed & (F.col("_any") > w2), 1).otherwise(0)).cast("long").alias("negatives_after_window"),
        F.sum(F.when(~lapsed | F.col("_acc").isNotNull(), 1).otherwise(0)).cast("long").alias("accepted_tags"),
    )


def feature_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per plaza: stale share, mean travel density and daily-pass share of two cohorts, and their change.

    Both are cohort features of the same plazas. A tag without history counts
    as not stale, with density 0 and no daily pass.
    """
    measures = {
        "stale_share": stale_flag().cast("double"),
        "mean_density": F.coalesce(F.lit(100.0) * standard_density_ratio(), F.lit(0.0)),
        "daily_pass_share": F.coalesce(F.col("daily_pass").cast("double"), F.lit(0.0)),
    }
    ends = {"earlier": earlier, "later": later}
    rows = [df.select("plaza_id", F.lit(end).alias("window"), *(m.alias(c) for c, m in measures.items())) for end, df in ends.items()]
    means = [F.avg(F.when(F.col("window") == end, F.col(c))).alias(f"{c}_{end}") for c in measures for end in ends]
    both = rows[0].union(rows[1]).groupBy("plaza_id").agg(F.count_if(F.col("window") == "later").alias("tags"), *means)
    out = ["plaza_id", "tags"]
    for c in measures:
        out += [f"{c}_earlier", f"{c}_later", (F.col(f"{c}_later") - F.col(f"{c}_earlier")).alias(f"{c}_change")]
    return both.select(*out)
