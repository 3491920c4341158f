"""Allow or block web addresses: by rule where one fits, else by gradient-boosted trees on lexical features.

The addresses that rules decide are the labels the trees learn from, so the trees carry the rules' intent to
addresses that no rule names. What is known of a suffix is how common it is and how many of all its addresses are
blocked, the row's own label left out; of the first part of a path, how common it is; each tree level sees only some of the features, so none decides alone. All features come from the address's characters and from counts over all
addresses; everything runs in Spark's own expressions and its tree learner.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm.frames import first_by_hash, read_table, with_group_values

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Addresses decided by rules to learn from, at most.
SAMPLE = 50_000
#: The first parts of paths are counted by hash in this many places, so that their counts stay few.
SECTIONS = 1 << 14
FEATURES = (
    "length",
    "host_length",
    "host_labels",
    "depth",
    "digits",
    "hyphens",
    "entropy",
    "parameters",
    "fragment",
    "secure",
    "section_share",
    "suffix_share",
    "suffix_blocked",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is NULL or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits columns ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def lexical(url: Column) -> dict[str, Column]:
    """Features of an address alone."""
    n = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c))).cast("double")
    )
    plogp = F.aggregate(counts, F.lit(0.0), lambda total, k: total + F.when(k > 0, k * F.log2(k)).otherwise(0.0))
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / n,
        "hyphens": F.length("host") - F.length(F.replace(F.col("host"), F.lit("-"))),
        "entropy": F.log2(n) - plogp / n,
        "parameters": F.when(F.instr(url, "?") > 0, F.regexp_count(url, F.lit("&")) + 1).otherwise(0),
        "fragment": (F.instr(url, "#") > 0).cast("int"),
        "secure": url.startswith("https:").cast("int"),
    }


def judge_urls(pages: DataFrame, key: str, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every address.

    ``pages`` needs ``url`` and the column named ``key``; other columns are ignored. A rule ``host/path`` fits its
    host and all subdomains if the path starts with the rule's; the longest wins. ``verdict`` is the rule's, else
    that of the trees. Returns one row per row of ``pages``: key, host, path, rule (NULL if none fits), verdict.
    An address that is NULL or has no ``://`` has an empty host and path and is judged like any other. If no
    address fits a rule there is nothing to learn, and all are allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.col(key).alias("key"), F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, says = first_rule(rules)
    section = F.pmod(F.xxhash64(F.regexp_extract("path", r"^/([^/]*)/", 1)), F.lit(SECTIONS))
    split = split.withColumns({"rule": rule, "says": says, "suffix": F.regexp_extract("host", r"[^.]*$", 0), "section": section})
    suffixes = split.groupBy("suffix").agg(F.count("*").alias("n"), F.count_if(F.col("says") == "block").alias("blocked"))
    suffixes = stage(pages.sparkSession, suffixes, "urls", "suffixes")
    sections = stage(pages.sparkSession, split.groupBy("section").agg(F.count("*").alias("n_section")), "urls", "sections")
    total = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = F.when(F.col("says") == "block", 1).otherwise(0)
    counts = {
        "section_share": F.col("n_section") / max(1, total),
        "suffix_share": F.col("n") / max(1, total),
        "suffix_blocked": (F.col("blocked") - own) / F.col("n"),
    }
    known = with_group_values(with_group_values(split, suffixes, "suffix", "key"), sections, "section", "key")
    rows = known.withColumns(lexical(F.col("url")) | counts)
    ruled = rows.where("says is not null").withColumn("label", (F.col("says") == "block").cast("double"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = vectors.transform(first_by_hash(ruled.select("url", "label", *FEATURES), "url", SAMPLE))
    if sample.isEmpty():
        return split.select(F.col("key").alias(key), "host", "path", "rule", F.lit("allow").alias("verdict"))
    model = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, featureSubsetStrategy="onethird", seed=7).fit(sample)
    judged = model.transform(vectors.transform(rows))
    learnt = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("says", learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), "page_id")
