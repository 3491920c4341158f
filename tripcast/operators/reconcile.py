"""Compare the document export of accepted trips with the transactions it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import accepted, blank_tag, trim_tag

COMPARED = ("exit_plaza_id", "exit_ts", "posted_ts")


def reconcile_documents(txns: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per ``txn_id`` with a problem: its number of documents and the sorted names of its problems.

    ``changed``: a document differs from the latest version of the transaction
    (tags compare trimmed, NULL equals only NULL); ``missing``: accepted, but
    no document; ``not_accepted``: has a document, but is not accepted;
    ``repeated``: several documents; ``unknown``: a document without a
    transaction. Both sides meet in one grouping that keeps the newest version
    and the least and greatest document, so nothing is joined.
    """
    fields = F.struct(trim_tag("tag_id").alias("tag_id"), *COMPARED)
    sold = txns.select("txn_id", F.col("posted_ts").alias("version"), F.struct(fields.alias("fields"), (accepted() & ~blank_tag()).alias("accepted")).alias("txn"), F.lit(0).alias("is_doc"))
    stored = documents.select("txn_id", fields.alias("doc"), F.lit(1).alias("is_doc"))
    both = sold.unionByName(stored, allowMissingColumns=True).groupBy("txn_id").agg(
        F.max_by("txn", "version").alias("txn"),
        F.min("doc").alias("least"),
        F.max("doc").alias("greatest"),
        F.sum("is_doc").alias("documents"),
    )
    held, known = F.col("documents") > 0, F.col("txn").isNotNull()
    same = F.col("txn.fields").eqNullSafe(F.col("least")) & F.col("txn.fields").eqNullSafe(F.col("greatest"))
    names = {
        "changed": held & known & ~same,
        "missing": ~held & F.col("txn.accepted"),
        "not_accepted": held & known & ~F.col("txn.accepted"),
        "repeated": F.col("documents") > 1,
        "unknown": ~known,
    }
    problems = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in names.items())))
    return both.select("txn_id", "documents", problems.alias("problems")).where(F.size("problems") > 0)
