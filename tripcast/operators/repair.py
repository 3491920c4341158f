"""Repairs of quarantined transactions: faults whose right value follows from the rest of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import blank_tag, trim_tag
from tripcast.operators.journeys import vehicle
from tripcast.operators.quality import clean


def only_tags(latest: DataFrame) -> DataFrame:
    """(plate, only_tag) of every vehicle that was ever seen with one tag and no other."""
    seen = latest.where(~blank_tag("tag_id")).select(vehicle().alias("plate"), trim_tag("tag_id").alias("tag"))
    tags = seen.where("plate is not null").groupBy("plate").agg(F.min("tag").alias("only_tag"), F.max("tag").alias("other"))
    return tags.where("only_tag = other").drop("other")


def repaired(rejected: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of ``rejected`` that can be put right, as clean trips, with the ``repairs`` made in ascending order.

    * ``entry_time``: an entry after the exit is unknown (NULL).
    * ``exit_plaza``: a code of one to five digits has lost its leading zeros.
    * ``tag``: a missing tag is the only one that ``latest`` (the latest version of every transaction) shows for the
      vehicle. Case and spaces of the plate do not matter.

    Rows that still break a rule after that are left out.
    """
    tagged = rejected.where(~blank_tag("tag_id")).withColumn("_tag", F.lit(False))
    found = (
        rejected.where(blank_tag("tag_id"))
        .withColumn("plate", vehicle())
        .join(only_tags(latest), "plate")
        .withColumns({"tag_id": F.col("only_tag"), "_tag": F.lit(True)})
    )
    late = F.coalesce(F.col("entry_ts") > F.col("exit_ts"), F.lit(False))
    short = F.coalesce(F.col("exit_plaza_id").rlike("^[0-9]{1,5}$"), F.lit(False))
    made = F.array_compact(F.array(F.when(late, "entry_time"), F.when(short, "exit_plaza"), F.when(F.col("_tag"), "tag")))
    both = tagged.unionByName(found.select(tagged.columns))
    right = both.withColumns(
        {
            "repairs": made,
            "entry_ts": F.when(~late, F.col("entry_ts")),
            "exit_plaza_id": F.when(short, F.lpad("exit_plaza_id", 6, "0")).otherwise(F.col("exit_plaza_id")),
        }
    )
    return clean(right, "repairs")
