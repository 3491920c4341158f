"""From raw documents to packed training sequences, in stages that each build on what the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the columns of
``docs``. ``run`` writes each result to the shared folder and reads it back as the next stage's documents, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm import decontamination, packing, repeats, simhash, toxicity
from tripcast.llm.frames import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(spark, docs, read_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return repeats.keep_unrepeated_text(spark, docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_holders(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of one length: the pieces of documents in them, with their ids."""
    return packing.pack_documents(spark, docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated text", without_repeated_text),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for nth, (_, step) in enumerate(STAGES, 1):
        docs = stage(spark, step(spark, docs, tables_dir), "corpus", f"stage-{nth}")
    return docs
