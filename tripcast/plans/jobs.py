"""End-to-end jobs over DataFrames: each returns one result frame; the caller picks the sink.

Every job is a single Catalyst plan whose number of Spark jobs does not grow
with the number of tags, plazas or run dates: loops over keys become grouping
keys, and loops over dates become a bounded ``explode`` of each row into the
dates it affects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import ISO_FORMAT, STANDARD_MODEL, US_FORMAT, contains_marker, day_flag, day_marks, lag_text, run_date, trim_tag
from tripcast.operators import cohort as C
from tripcast.operators import features as FT
from tripcast.operators import scoring as SC
from tripcast.operators import training as TR

DAYS = 7
#: Equal steps of probability within which the scores of a plaza are ranked.
SCORE_BANDS = 4096


def plaza_week_grid(documents: DataFrame, as_of, days: int = DAYS) -> DataFrame:
    """Seven-day travel grid per (tag, exit plaza) from qualified-trip documents, oldest slot first.

    ``as_of`` is mandatory; only its first ten characters count. Documents
    without a posting time or exit plaza are ignored; a document's day is the
    date of ``posted_ts``. ``day_k`` is slot k's date as ``MM/dd/yyyy``.
    """
    d = run_date(as_of)
    docs = documents.where(F.col("posted_ts").isNotNull() & F.col("exit_plaza_id").isNotNull()).withColumn(
        "tag_id", trim_tag("tag_id")
    )
    flags = FT.plaza_travel_flags(docs, d, days, time_col="posted_ts")
    cols = ["tag_id", "plaza_id"]
    for k in range(1, days + 1):
        day = d - dt.timedelta(days=days + 1 - k)
        cols += [F.lit(day.strftime("%m/%d/%Y")).alias(f"day_{k}"), f"travelled_{k}"]
    return flags.select(*cols)


def grid_for_dates(documents: DataFrame, first, last, days: int = DAYS) -> DataFrame:
    """:func:`plaza_week_grid` for every run date ``first..last`` in one plan, with ``as_of``.

    Each document day feeds the ``days + 1`` run dates whose week holds it, so
    the plan reads the documents once whatever the number of run dates.
    """
    f, l_ = run_date(first, "first run date"), run_date(last, "last run date")
    docs = (
        documents.where(F.col("posted_ts").isNotNull() & F.col("exit_plaza_id").isNotNull())
        .select(trim_tag("tag_id").alias("tag_id"), F.col("exit_plaza_id").alias("plaza_id"), F.to_date("posted_ts").alias("p"))
        .where(F.col("p").between(F.lit(f - dt.timedelta(days=days)), F.lit(l_)))
        .distinct()
    )
    exploded = docs.withColumn("as_of", F.explode(F.sequence("p", F.date_add("p", days)))).where(
        F.col("as_of").between(F.lit(f), F.lit(l_))
    ).withColumn("_k", F.datediff("p", "as_of") + days + 1)
    flags = exploded.groupBy("as_of", "tag_id", "plaza_id").agg(
        *[day_flag(F.col("_k") == k).alias(f"travelled_{k}") for k in range(1, days + 1)]
    )
    cols = ["as_of", "tag_id", "plaza_id"]
    for k in range(1, days + 1):
        cols += [lag_text("as_of", days + 1 - k, US_FORMAT).alias(f"day_{k}"), f"travelled_{k}"]
    return flags.select(*cols)


FEATURE_COLUMNS = [
    "tag_id",
    "plaza_id",
    *[c for k in range(1, DAYS + 1) for c in (f"day_{k}", f"travelled_{k}")],
    "discount",
    "span_days",
    "min_days",
    "max_days",
    "unique_days",
    "trip_count",
    "daily_pass",
]


def cohort_features(
    trips: DataFrame,
    plaza: str | None,
    window_start,
    window_end,
    history_start,
    days: int = DAYS,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Cohort labels with seven-day flags, recent discount and history features at each tag's own anchor.

    Slots are newest first (``day_1`` is the day before the anchor, as
    ``yyyy-MM-dd``); flags and discount look at exits at the cohort's plaza,
    history at every plaza from ``history_start`` to the day before the
    anchor. ``plaza=None`` builds every entry plaza's cohort in one plan,
    keyed by (plaza, tag). The result also carries ``anchor_date``,
    ``recent_date`` and ``in_window``. ``cohort`` may pass in the labelled
    cohort already computed (for example written once and read back, as the
    three feature branches each read it).
    """
    window = (window_start, window_end)
    if cohort is None:
        cohort = C.label_cohort(trips, plaza, window_start, window_end)
    week = FT.week_features(trips, cohort, days, window)
    hist = FT.history_features(trips, cohort, history_start, window)
    full = FT.fill_missing_features(cohort, hist).join(
        week.drop("anchor_date"), ["plaza_id", "tag_id"]
    )
    days_cols = [lag_text("anchor_date", k, ISO_FORMAT).alias(f"day_{k}") for k in range(1, days + 1)]
    return full.select(
        *[c for c in FEATURE_COLUMNS if not c.startswith("day_")],
        *days_cols,
        "anchor_date",
        "recent_date",
        "in_window",
    ).select(*FEATURE_COLUMNS, "anchor_date", "recent_date", "in_window")


def cohort_scores(features: DataFrame) -> DataFrame:
    """Inline-model probability per cohort row of :func:`cohort_features`."""
    return SC.score_inline(features).select("tag_id", "plaza_id", "probability")


def scoring_inputs(trips: DataFrame, as_of, history_start, days: int = DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The grid, history and discount collections the scoring job reads, derived from trips.

    Grid: per (tag, exit plaza) posted in ``as_of - days .. as_of``, flags by
    posting date oldest first, ``as_of`` and the tag's daily-pass flag over
    exit dates ``history_start .. as_of - 1`` (0 without history). History:
    per tag, ``unique_days``, ``min_days``, ``max_days`` over those dates.
    Discounts: per (tag, exit plaza) over those dates.
    """
    d = run_date(as_of)
    hist = FT.history_stats(trips, history_start, d)
    grid = (
        FT.plaza_travel_flags(trips, d, days)
        .join(hist.select("tag_id", "daily_pass"), "tag_id", "left")
        .select(
            "tag_id",
            "plaza_id",
            F.lit(d).alias("as_of"),
            *S.FLAG_COLUMNS,
            F.coalesce("daily_pass", F.lit(0)).cast("int").alias("daily_pass"),
        )
    )
    history = hist.select("tag_id", "unique_days", "min_days", "max_days", F.lit(d).alias("computed_on"))
    discounts = FT.plaza_discount_flag(trips, history_start, d)
    return grid, history, discounts


def plaza_scores_from_trips(trips: DataFrame, plazas: DataFrame, as_of, history_start) -> DataFrame:
    """Standard-model probability per (tag, listed plaza) from features derived from trips at ``as_of``."""
    grid, history, discounts = scoring_inputs(trips, as_of, history_start)
    g = SC.at_listed_plazas(grid, plazas)
    rows = g.join(history, "tag_id").join(discounts.select("tag_id", "plaza_id", "discount_applied"), ["tag_id", "plaza_id"])
    return SC.score(rows, STANDARD_MODEL).select("tag_id", "plaza_id", "probability")


def training_set(
    trips: DataFrame,
    plaza: str,
    window_start,
    window_end,
    skip_latest: int = 0,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Training rows: per cohort tag, its last accepted exit at ``plaza`` before its anchor, labelled.

    The cohort counts lapsed tags only through accepted entries; the newest
    ``skip_latest`` anchor dates and their tags are left out. ``stage``, when
    given, materialises the cohort once (it feeds both the anchor ranking
    and the labelled rows).
    """
    cohort = C.label_cohort(trips, plaza, window_start, window_end, accepted_negatives=True)
    if stage is not None:
        cohort = stage(cohort)
    kept = C.keep_anchors(cohort, C.anchor_dates(cohort, skip_latest))
    rows = TR.labelled_last_trips(trips, kept, plaza, window=(window_start, window_end))
    return TR.conform_training_rows(rows)


def training_set_windows(
    trips: DataFrame,
    plaza: str,
    window_starts: Sequence,
    days: int = DAYS,
    skip_latest: int = 0,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """:func:`training_set` for several ``days``-long windows, stacked with ``window_start``.

    The window is a key, not a loop: one grouping labels every window's
    cohort, anchors are ranked per window, and one pass over the accepted
    exits builds every window's rows, so the work does not multiply with the
    number of windows. ``stage``, when given, materialises the cohorts once.
    """
    starts = [run_date(s, "window start") for s in window_starts]
    windows = [(w1, w1 + dt.timedelta(days=days - 1)) for w1 in starts]
    cohort = C.label_cohort_windows(trips, plaza, windows, accepted_negatives=True)
    if stage is not None:
        cohort = stage(cohort)
    keys = ("plaza_id", "window_start")
    kept = C.keep_anchors(cohort, C.anchor_dates(cohort, skip_latest, keys), keys)
    span = (min(w1 for w1, _ in windows), max(w2 for _, w2 in windows))
    rows = TR.labelled_last_trips(trips, kept, plaza, window=span, carry=("window_start",))
    return rows.select("window_start", *[F.col(f.name).cast(f.dataType) for f in S.TRAINING_ROWS.fields])


def _date_range(first, last) -> tuple[dt.date, dt.date]:
    f, l_ = run_date(first, "first run date"), run_date(last, "last run date")
    if l_ < f:
        raise ValueError("the last run date is before the first")
    return f, l_


def score_backtest(trips: DataFrame, plazas: DataFrame, first, last, history_start, days: int = DAYS) -> DataFrame:
    """Standard-model probability of every one of the :func:`backtest_examples`, with ``passed``."""
    scored = SC.score(backtest_examples(trips, plazas, first, last, history_start, days), STANDARD_MODEL)
    return scored.select("as_of", "tag_id", "plaza_id", "probability", "passed")


def _as_text(marks: list[Column]) -> Column:
    """Marked days as text: a 1 or 0 for each date, in order."""
    return F.concat(*(F.reverse(F.lpad(F.bin(m), 64, "0")) for m in marks))


def backtest_examples(trips: DataFrame, plazas: DataFrame, first, last, history_start, days: int = DAYS) -> DataFrame:
    """The inputs of :func:`plaza_scores_from_trips` for every run date ``first..last`` in one plan, with ``passed``.

    Trips are reduced to one row per (tag, exit plaza) with the days it was
    posted and travelled on, a bit for each. The tag's days at any plaza are put
    beside them. Only then is each row repeated for the run dates whose week
    holds one of its postings, and all inputs as of that date are read off
    these days. So ``trips`` is read once, and what is shuffled does not grow
    with the number of run dates. ``passed`` is 1 when the tag exited at the
    plaza on the run date itself.
    """
    f, l_ = _date_range(first, last)
    h = run_date(history_start, "history start")
    week = f - dt.timedelta(days=days)
    day = F.col("trip_date")
    known = day.between(F.lit(h), F.lit(l_ - dt.timedelta(days=1)))
    posted, travelled = day_marks(F.to_date("posted_ts"), week, l_), day_marks(day, h, max(h, l_))
    pairs = trips.groupBy("tag_id", F.col("exit_plaza_id").alias("plaza_id")).agg(
        *[m.alias(f"_posted_{i}") for i, m in enumerate(posted)],
        *[m.alias(f"_here_{i}") for i, m in enumerate(travelled)],
        F.min(F.when(known, day)).alias("_first_trip"),
        F.min(F.when(known & (F.col("discount_amount") > 0), day)).alias("_first_disc"),
        F.min(F.when(known & contains_marker("reason_desc", FT.DAILY_PASS_MARKER), day)).alias("_first_daily"),
    )
    # One row per plaza of the tag, however many trips it has.
    tag = Window.partitionBy("tag_id")
    rows = pairs.select(
        "tag_id",
        "plaza_id",
        "_first_trip",
        "_first_disc",
        F.min("_first_daily").over(tag).alias("_first_daily"),
        F.min("_first_trip").over(tag).alias("_first"),
        _as_text([F.col(f"_posted_{i}") for i in range(len(posted))]).alias("_posted"),
        _as_text([F.col(f"_here_{i}") for i in range(len(travelled))]).alias("_here"),
        _as_text([F.bit_or(f"_here_{i}").over(tag) for i in range(len(travelled))]).alias("_days"),
    )
    rows = SC.at_listed_plazas(rows.where(F.col("_first_trip") < F.lit(l_)), plazas)
    dates = F.sequence(F.greatest(F.lit(f), F.date_add("_first_trip", 1)), F.lit(l_))
    # The week before a run date and the date itself, and all days of the history before it.
    rows = rows.withColumn("as_of", F.explode(dates)).withColumns(
        {
            "_week": F.substr("_posted", F.datediff("as_of", F.lit(f)) + 1, F.lit(days + 1)),
            "_before": F.substr("_days", F.lit(1), F.datediff("as_of", F.lit(h))),
        }
    )

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    return rows.where(F.instr("_week", "1") > 0).select(
        "as_of",
        "tag_id",
        "plaza_id",
        *[F.substr("_week", F.lit(k), F.lit(1)).cast("int").alias(f"travelled_{k}") for k in range(1, days + 1)],
        F.length(F.replace("_before", F.lit("0"), F.lit(""))).cast("long").alias("unique_days"),
        F.instr(F.reverse("_before"), "1").alias("min_days"),
        F.datediff("as_of", "_first").alias("max_days"),
        flag(F.col("_first_daily") < F.col("as_of")).alias("daily_pass"),
        flag(F.col("_first_disc") < F.col("as_of")).alias("discount_applied"),
        F.substr("_here", F.datediff("as_of", F.lit(h)) + 1, F.lit(1)).cast("int").alias("passed"),
    )


def auc_by_plaza(backtest: DataFrame) -> DataFrame:
    """Per plaza: rows, positives, rank AUC (ties count one half) and Brier score of non-NULL scores.

    Rows are first reduced to one per (plaza, distinct probability) with their
    positive and negative counts. These are ranked in narrow score bands, then
    the bands of a plaza are ranked as wholes, so no task sorts all scores of
    a busy plaza.
    """
    b = backtest.where(F.col("probability").isNotNull())
    per = b.groupBy("plaza_id", "probability").agg(
        F.sum("passed").cast("long").alias("_pos"),
        F.sum(1 - F.col("passed")).cast("long").alias("_neg"),
        F.sum((F.col("probability") - F.col("passed")) ** 2).alias("_sse"),
    )
    per = per.withColumn("_band", F.floor(F.col("probability") * SCORE_BANDS)).withColumn("_wins", 0.5 * F.col("_pos") * F.col("_neg"))
    for keys, order in ((["plaza_id", "_band"], "probability"), (["plaza_id"], "_band")):
        below = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        beaten = F.col("_pos") * F.coalesce(F.sum("_neg").over(below), F.lit(0))
        per = per.withColumn("_wins", F.col("_wins") + beaten).groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("_pos", "_neg", "_wins", "_sse"))
        )
    agg = per.select(
        "plaza_id",
        (F.col("_pos") + F.col("_neg")).alias("rows"),
        F.col("_pos").alias("positives"),
        F.col("_neg").alias("_negatives"),
        "_wins",
        "_sse",
    )
    return agg.select(
        "plaza_id",
        "rows",
        "positives",
        F.when(
            (F.col("positives") > 0) & (F.col("_negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("_negatives").cast("double")),
        ).alias("auc"),
        (F.col("_sse") / F.col("rows")).alias("brier"),
    )


def calibration(backtest: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted and observed pass rates per probability bin (probability 1.0 falls in the last bin)."""
    b = backtest.where(F.col("probability").isNotNull()).withColumn(
        "bin", F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    )
    return b.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("passed").cast("double")).alias("observed_rate"),
    )
