"""The daily chain from trips to scores, added run by run to collections that last."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.functions import run_date
from tripcast.operators import features as FT
from tripcast.operators import scoring as SC
from tripcast.operators.trips import held_versions, normalize_trips
from tripcast.plans.jobs import plaza_week_grid
from tripcast.sources import commits as CM

SCORES = T.StructType([*S.SCORES.fields, T.StructField("as_of", T.DateType(), True)])


def _kept(df: DataFrame, collection: str, day) -> DataFrame:
    """``df`` as the collection's rows of ``day``: written now, unless an earlier attempt finished them."""
    spark, df = df.sparkSession, df.withColumn("as_of", F.lit(day))
    if day not in CM.committed_slices(spark, collection, T.DateType()):
        attempt = CM.new_attempt()
        CM.write_attempt(df, collection, attempt, ["as_of"])
        CM.commit(spark, collection, attempt, [day], T.DateType())
    return CM.read_committed(spark, collection, df.schema, "as_of", T.DateType()).where(F.col("as_of") == day).drop("as_of")


def known_totals(txns: DataFrame, history_start, first: dt.date, last: dt.date) -> DataFrame:
    """Trips reduced to what the features of the run dates ``first .. last`` look at, by the run dates that know them.

    A trip counts from the day after it, once it is posted (``known_from``),
    until a later version of it is posted (``known_until``; NULL if that is
    not before ``last`` is over). Of a transaction corrected later, a run date
    so finds the version known then, without a look at the others.
    """
    posted = F.to_date("posted_ts")
    trips = normalize_trips(held_versions(txns.where(posted <= F.lit(last))), "replaced_on")
    trips = trips.withColumns(
        {
            "known_from": F.greatest(F.date_add("trip_date", 1), posted, F.lit(first)),
            "known_until": F.col("replaced_on"),
        }
    ).where(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from")))
    end = last - dt.timedelta(days=1)
    return FT.trip_totals(trips, run_date(history_start, "history start"), end, ("known_from", "known_until"))


def score_days(
    txns: DataFrame,
    documents: DataFrame,
    plazas: DataFrame,
    out_dir: str,
    first,
    last,
    history_start,
    stage: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the run dates ``first .. last`` to the collections ``grids``, ``history``, ``discounts`` and ``scores`` below ``out_dir``.

    Each run knows only what was posted by its date. A date that is complete
    is left alone, and one that was stopped goes on from its last whole
    collection. ``stage`` stores the known trips, reduced once for all dates
    that are missing.
    """
    f, l_ = run_date(first, "first run date"), run_date(last, "last run date")
    complete = CM.committed_slices(txns.sparkSession, f"{out_dir}/scores", T.DateType())
    missing = [d for i in range((l_ - f).days + 1) if (d := f + dt.timedelta(days=i)) not in complete]
    if not missing:
        return
    totals = stage(known_totals(txns, history_start, missing[0], missing[-1]))
    for d in missing:
        until = F.col("known_until")
        known = totals.where((F.col("known_from") <= F.lit(d)) & (until.isNull() | (until > F.lit(d))))
        _score_day(known, documents, plazas, out_dir, d, history_start)


def _score_day(totals: DataFrame, documents: DataFrame, plazas: DataFrame, out_dir: str, d: dt.date, history_start) -> None:
    grid = _kept(plaza_week_grid(documents, d), f"{out_dir}/grids", d)
    history = _kept(FT.history_stats(None, history_start, d, totals=totals), f"{out_dir}/history", d)
    discounts = _kept(FT.plaza_discount_flag(None, history_start, d, totals=totals), f"{out_dir}/discounts", d)
    rows = (
        SC.at_listed_plazas(grid, plazas)
        .join(discounts.select("tag_id", "plaza_id", "discount_applied"), ["tag_id", "plaza_id"])
        .join(history, "tag_id")
    )
    _kept(SC.score(rows).select("tag_id", "plaza_id", "probability"), f"{out_dir}/scores", d)


def read_scores(spark, out_dir: str) -> DataFrame:
    """The scores of every complete run date."""
    scores = CM.read_committed(spark, f"{out_dir}/scores", SCORES, "as_of", T.DateType())
    return scores.select("as_of", "tag_id", "plaza_id", "probability")
