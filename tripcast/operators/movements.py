"""How tags move between plazas, and tags that several vehicles use.

Both follow a tag's trips in time. A fleet tag may hold a large share of all
trips, so each day of a tag is worked on by itself and only one row per tag
and day is then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 3_600_000_000


def moves(trips: DataFrame) -> DataFrame:
    """(from_plaza_id, to_plaza_id, tag_id, micros) from each trip's exit to the tag's next exit.

    Trips without an exit plaza are left out; ties in ``exit_ts`` go by
    ``txn_id``. A tag's last trip starts no move. ``micros`` is the time
    between the two exits in microseconds.
    """
    exits = trips.where(F.col("exit_plaza_id").isNotNull()).select(
        "tag_id", "trip_date", F.struct("exit_ts", "txn_id", "exit_plaza_id").alias("here")
    )
    in_day = exits.withColumn("next", F.lead("here").over(Window.partitionBy("tag_id", "trip_date").orderBy("here")))
    days = exits.groupBy("tag_id", "trip_date").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    over_night = days.withColumn("next", F.lead("first").over(Window.partitionBy("tag_id").orderBy("trip_date")))
    both = in_day.select("tag_id", "here", "next").union(over_night.select("tag_id", "here", "next"))
    return both.where(F.col("next").isNotNull()).select(
        F.col("here.exit_plaza_id").alias("from_plaza_id"),
        F.col("next.exit_plaza_id").alias("to_plaza_id"),
        "tag_id",
        F.expr("timestampdiff(MICROSECOND, here.exit_ts, next.exit_ts)").alias("micros"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """Exact median of an integer column per group, the mean of the middle two for an even number.

    Values are counted in ranges of ``step`` first; only the range that holds
    the middle is then put in order, so a large group is never sorted whole.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.expr(f"{value} div {step}"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    ranges = ranges.withColumns({"_before": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_all": F.sum("_size").over(group)})
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low)).drop("_size")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    ranked = counted.join(middle, [*keys, "_range"]).withColumn("_upto", upto)
    lower, upper = (F.min(F.when(F.col("_upto") >= rank, F.col(value))) for rank in (low, high))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def next_plazas(moved: DataFrame) -> DataFrame:
    """Per pair of exit plazas of :func:`moves`: moves, distinct tags, share of the moves from there, median hours."""
    pair = ["from_plaza_id", "to_plaza_id"]
    by_tag = moved.groupBy(*pair, "tag_id").agg(F.count(F.lit(1)).alias("n"))
    totals = by_tag.groupBy(*pair).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("tags"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_plaza_id"))
    return (
        totals.withColumn("share", share)
        .join(exact_medians(moved, pair, "micros", MINUTE), pair)
        .select(*pair, "moves", "tags", "share", (F.col("median") / HOUR).alias("median_hours"))
    )


def most_at_once(trips: DataFrame) -> DataFrame:
    """Per tag, the largest number of its trips under way at one instant.

    A trip is under way from ``entry_ts`` up to but not including ``exit_ts``;
    one whose entry is missing or not before its exit never is. Tags without
    any such trip have no row.
    """
    ends = F.explode(F.array(F.struct(F.col("entry_ts").alias("at"), F.lit(1).alias("n")), F.struct(F.col("exit_ts").alias("at"), F.lit(-1).alias("n"))))
    changes = trips.where("entry_ts < exit_ts").select("tag_id", ends.alias("end")).groupBy("tag_id", "end.at").agg(F.sum("end.n").alias("n"))
    changes = changes.withColumn("day", F.to_date("at"))
    running = F.sum("n").over(Window.partitionBy("tag_id", "day").orderBy("at"))
    days = changes.withColumn("now", running).groupBy("tag_id", "day").agg(F.max("now").alias("peak"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("tag_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.withColumn("peak", F.col("peak") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return peaks.groupBy("tag_id").agg(F.max("peak").alias("most_at_once"))


def shared_tags(trips: DataFrame) -> DataFrame:
    """Tags with several licence plates or with trips under way at the same time.

    Plates compare without case and spaces; NULL and blank ones don't count.
    """
    plate = F.nullif(F.lower(F.replace("vehicle_number", F.lit(" "), F.lit(""))), F.lit(""))
    by_plate = trips.groupBy("tag_id", plate.alias("plate")).agg(F.count(F.lit(1)).alias("n"))
    tags = by_plate.groupBy("tag_id").agg(F.sum("n").alias("trips"), F.count("plate").alias("vehicles"))
    return (
        tags.join(most_at_once(trips), "tag_id", "left")
        .withColumn("most_at_once", F.coalesce("most_at_once", F.lit(0)).cast("long"))
        .where("vehicles > 1 or most_at_once > 1")
    )
