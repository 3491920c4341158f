"""Quality rules: fixed limits on a text's words, and outliers among texts of its language and source.

A text whose statistics are unlike those of its group is rejected by its Mahalanobis distance. Mean and
covariance come from the minimum-covariance-determinant method: of all choices of three quarters of a group, they
are estimated on the one that lies closest together, so that junk does not shift them. It is searched from several
starts by concentration steps, each of which takes the rows nearest to the last estimate and lowers the determinant.
Estimates of a language and source are drawn towards those of the language, and these towards those of all texts,
the more the fewer texts there are. Everything is expressed in Spark's own functions; groups are keys, not loops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm.frames import read_table, with_group_values

SPACE = " \t\n\x0b\f\r"
WINDOW = 5
LEAST_WORDS = 10
#: Percent of the words that may lie in repeated windows.
REPEATS = 20
#: Transformed statistics, each with a floor for its standard deviation: in many groups nearly all texts have the
#: same value of some, and the least difference would count as an outlier.
FLOORS = {"word_length": 0.1, "symbols": 0.5, "repeats": 0.5, "lines": 0.5}
KEPT_SHARE = 0.75
#: What the covariance of the closest three quarters of normal data in four dimensions is too small by.
CONSISTENCY = 1.487
#: Squared distance beyond which a text is rejected: one in 200,000 of normal data in four dimensions.
CUTOFF = 30.0
#: A group's estimate weighs as much as that of the wider group once it has this many texts.
PRIOR = 50
#: Steps end when no determinant falls by more than this share. They always end; the limit only guards against rounding.
SETTLED, MOST_STEPS = 1e-4, 50


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the array."""

    def repeats(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; positions come along only if there are any.
        twice = let(hashes, lambda s: F.size(s) > F.size(F.array_distinct(s)))
        return F.when(twice, let(hashes, covered)).otherwise(0)

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(F.array_sort(again(s)), total))

    def again(s: Column) -> Column:
        none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
        n = F.size(s)
        beside = F.arrays_zip(s.alias("s"), F.concat(none, F.slice(s, 1, n - 1)).alias("a"), F.concat(F.slice(s, 2, n), none).alias("b"))
        same = F.filter(beside, lambda x: F.coalesce(x["s"]["h"] == x["a"]["h"], F.lit(False)) | F.coalesce(x["s"]["h"] == x["b"]["h"], F.lit(False)))
        return F.transform(same, lambda x: x["s"]["i"])

    def total(places: Column) -> Column:
        after = F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(1 << 30)))
        steps = F.zip_with(places, after, lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda t, x: t + x)

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    each = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(let(each, windows), repeats)).otherwise(0).cast("long")


def word_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of column ``text``."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    doubled = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
    return docs.select(
        *(c for c in docs.columns if c != "text"), counts.alias("counts"), symbols.alias("n_symbols"), doubled.alias("n_dup_lines")
    ).select("*", "counts.*").drop("counts")


def transformed() -> dict[str, Column]:
    """The statistics that are compared. A few words of average text are added, so that short texts, whose
    ratios vary most, lie near the middle."""
    words = F.col("n_words") + 50
    return {
        "word_length": F.log((F.col("word_chars") + 275) / words),
        "symbols": F.log1p(1000 * F.col("n_symbols") / (F.col("word_chars") + 275)),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / words),
        "lines": F.log1p(100 * F.col("n_dup_lines") / words),
    }


def covariances() -> list[tuple[str, str, str]]:
    """(column, statistic, statistic) of each entry of a covariance matrix, one triangle of it."""
    names = list(FLOORS)
    return [(f"c_{b}_{a}", a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def factored(usual: DataFrame, scale: float) -> DataFrame:
    """``usual`` with the Cholesky factor of each covariance, column by column, so that no expression grows."""
    names = list(FLOORS)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            c = F.col(f"c_{b}_{a}") * scale + (FLOORS[a] ** 2 if i == j else 0.0)
            for k in range(j):
                c = c - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            factor = F.sqrt(F.greatest(c, F.lit(1e-9))) if i == j else c / F.col(f"l_{j}{j}")
            usual = usual.withColumn(f"l_{i}{j}", factor)
    return usual


def with_distance(rows: DataFrame, name: str) -> DataFrame:
    """Squared Mahalanobis distance of each row from the mean joined to it."""
    for i, a in enumerate(FLOORS):
        x = F.col(a) - F.col(f"m_{a}")
        for k in range(i):
            x = x - F.col(f"l_{i}{k}") * F.col(f"z_{k}")
        rows = rows.withColumn(f"z_{i}", x / F.col(f"l_{i}{i}"))
    return rows.withColumn(name, sum((F.col(f"z_{i}") ** 2 for i in range(1, len(FLOORS))), F.col("z_0") ** 2))


def moments() -> list[Column]:
    mean = [F.avg(a).alias(f"m_{a}") for a in FLOORS]
    return [F.count("*").alias("n"), *mean, *(F.covar_pop(b, a).alias(c) for c, a, b in covariances())]


def starting_moments(rows: DataFrame) -> DataFrame:
    """(part, trial, n, moments): several first guesses for each part.

    The median with the spread of the middle half, the moments of all rows, and those of either half of them.
    """
    middle = rows.groupBy("part").agg(
        F.count("*").alias("n"), *(F.percentile_approx(a, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(a) for a in FLOORS)
    )
    spread = [(((F.col(a)[2] - F.col(a)[0]) / 1.349) ** 2 if a == b else F.lit(0.0)).alias(c) for c, a, b in covariances()]
    robust = middle.select("part", F.lit("0").alias("start"), "n", *(F.col(a)[1].alias(f"m_{a}") for a in FLOORS), *spread)
    half = F.when(F.pmod(F.xxhash64("key"), F.lit(2)) == 0, "2").otherwise("3")
    plain = rows.withColumn("start", F.explode(F.array(F.lit("1"), half))).groupBy("part", "start").agg(*moments())
    both = robust.unionByName(plain)
    return both.withColumn("trial", F.concat("start", F.lit(" "), "part")).drop("start")


def robust_moments(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(part, n, moments, determinant) of the closest rows of each ``part``; ``n`` counts all its rows.

    ``rows`` has key, part and the statistics. Each trial goes on until it settles; the smallest determinant wins.
    """
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"))
    volume = F.lit(2.0) * sum((F.log(F.col(f"l_{i}{i}")) for i in range(1, len(FLOORS))), F.log("l_00"))
    now = factored(starting_moments(rows), 1.0).withColumn("volume", F.lit(None).cast("double"))
    now, done = stage(spark, now, "quality", "start"), []
    for step in range(MOST_STEPS):
        far = with_distance(with_group_values(rows, now.drop("n", "volume"), "part", "key"), "far").select("key", "part", "trial", *FLOORS, "far")
        edge = stage(spark, far.groupBy("trial").agg(F.percentile_approx("far", KEPT_SHARE, 1000).alias("edge")), "quality", f"edge-{step}")
        close = with_group_values(far, edge, "trial", "key").where("far <= edge").groupBy("part", "trial").agg(*moments())
        next_ = factored(close, CONSISTENCY).withColumn("volume", volume)
        next_ = next_.join(now.select("trial", F.col("volume").alias("before")), "trial")
        next_ = stage(spark, next_.withColumn("settled", F.coalesce(F.col("volume") > F.col("before") - SETTLED, F.lit(False))), "quality", f"step-{step}")
        done.append(next_.where("settled").drop("before", "settled"))
        now = next_.where("not settled").drop("before", "settled")
        if now.isEmpty():
            break
    every = reduce(DataFrame.unionByName, done, now)
    columns = [f"m_{a}" for a in FLOORS] + [c for c, _, _ in covariances()]
    best = every.groupBy("part").agg(F.min_by(F.struct("volume", *columns), F.struct("volume", "trial")).alias("best"))
    return stage(spark, best.select("part", "best.*").join(sizes, "part"), "quality", "moments")


def drawn_towards(own: DataFrame, wider: DataFrame) -> DataFrame:
    """Moments of ``own`` mixed with those of the ``wider`` group that its column ``above`` names."""
    wide = wider.select(F.col("part").alias("above"), *(F.col(c).alias(f"w_{c}") for c in wider.columns if c[:2] in ("m_", "c_")))
    both = own.join(wide, "above", "left")
    share = F.coalesce(F.col("n") / (F.col("n") + PRIOR), F.lit(0.0))
    columns = {}
    for a in FLOORS:
        columns[f"m_{a}"] = F.coalesce(share * F.col(f"m_{a}"), F.lit(0.0)) + (1 - share) * F.col(f"w_m_{a}")
    for c, a, b in covariances():
        apart = (F.col(f"m_{a}") - F.col(f"w_m_{a}")) * (F.col(f"m_{b}") - F.col(f"w_m_{b}"))
        columns[c] = F.coalesce(share * F.col(c) + share * (1 - share) * apart, F.lit(0.0)) + (1 - share) * F.col(f"w_{c}")
    return both.select("part", *(value.alias(name) for name, value in columns.items()))


def judge_quality(spark: SparkSession, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Statistics and verdict of every text.

    ``docs`` needs text, lang, source and the column named ``key``; other columns are ignored. Returns one row per
    row of ``docs``: key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too few words,
    or too many in repeated windows), kept (neither that nor an outlier in its language and source) and
    distance_squared. A NULL text has no words and fails; NULL languages and sources are values like any other.
    """
    parts = {"part": F.to_json(F.struct("lang", "source")), "speech": F.concat(F.lit("language "), F.to_json(F.struct("lang")))}
    rows = word_statistics(docs.select(F.col(key).alias("key"), *(p.alias(name) for name, p in parts.items()), "text"))
    failed = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {REPEATS} * n_words"
    rows = stage(spark, rows.withColumns(transformed() | {"base_failed": F.expr(failed)}), "quality", "statistics")
    # Texts that fail anyway say nothing about the others. Each other one counts in its own group and the wider ones.
    usable = rows.where("not base_failed").select("key", F.explode(F.array("part", "speech", F.lit("all"))).alias("part"), *FLOORS)
    found = robust_moments(spark, usable)
    groups = rows.select("part", "speech").distinct()
    speeches = groups.select(F.col("speech").alias("part"), F.lit("all").alias("above")).distinct().join(found, "part", "left")
    speeches = stage(spark, drawn_towards(speeches, found), "quality", "languages")
    usual = drawn_towards(groups.withColumnRenamed("speech", "above").join(found, "part", "left"), speeches)
    usual = stage(spark, factored(usual, CONSISTENCY), "quality", "usual")
    judged = with_distance(with_group_values(rows, usual, "part", "key", "left"), "distance_squared")
    kept = ~F.col("base_failed") & (F.coalesce("distance_squared", F.lit(0.0)) <= CUTOFF)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("key").alias(key), *counts, "base_failed", kept.alias("kept"), "distance_squared")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return judge_quality(spark, read_table(spark, tables_dir, "documents"))
