"""Word statistics and outliers against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from tripcast.llm import quality


def slow(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b", "a", "a a a a a", "a a a a a a", "é😀 x\x85y |", "x\n\nx\r\nx \n x"]
    for _ in range(200):
        words = rng.choices(["a", "b", "é$", "<d>", *map(str, range(rng.choice([2, 50])))], k=rng.choice([4, 5, 6, 30, 300]))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t", "\r\n"]) for w in words))
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    docs = spark.createDataFrame([(*r, None, "s", 1) for r in rows], "doc_id long, text string, lang string, source string, part int")
    out = quality.judge_quality(spark, docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out]
    assert sorted(got, key=str) == sorted([(d, *slow(t)) for d, t in rows], key=str)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in out)
    assert not any(r.kept and r.base_failed for r in out)
    assert quality.judge_quality(spark, docs.limit(0)).count() == 0


def test_rejects_what_is_unlike_its_group(spark):
    """A fifth of the group is junk full of symbols; it neither passes nor makes ordinary texts fail."""
    rng = random.Random(3)
    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))

    rows = [(i, " ".join(word() + ("|#" if i % 5 == 0 else "") for _ in range(rng.choice([12, 80, 900]))), "en", "s") for i in range(400)]
    rows.append((900, rows[1][1], "xx", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in quality.judge_quality(spark, docs).collect()}
    assert all(out[i].kept for i in range(400) if i % 5) and out[900].kept
    assert np.mean([not out[i].kept for i in range(0, 400, 5)]) > 0.6


def test_small_groups_get_the_least_determinant(spark):
    """Against a search of all choices of nine of twelve rows; some groups hold three that lie elsewhere."""
    rng = np.random.default_rng(5)
    names, groups = list(quality.FLOORS), {}
    for g in range(12):
        x = rng.normal(size=(12, 4)) @ rng.normal(size=(4, 4))
        x[:3] += rng.normal(size=4) * (g % 3) * 6
        groups[f"g{g}"] = x
    rows = [(int(i), part, *map(float, r)) for part, x in groups.items() for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, f"key long, part string, {', '.join(f'{n} double' for n in names)}")
    out = {r.part: r.volume for r in quality.robust_moments(spark, table).collect()}
    floors = np.diag([quality.FLOORS[n] ** 2 for n in names])

    def volume(x):
        return np.linalg.slogdet(np.cov(x.T, bias=True) * quality.CONSISTENCY + floors)[1]

    off = [out[part] - min(volume(x[list(c)]) for c in combinations(range(12), 9)) for part, x in groups.items()]
    assert min(off) > -1e-9 and max(off) < 0.7 and np.median(off) < 0.05, off


def test_small_sources_are_judged_within_their_language(spark):
    """All sources are small; one made-up language has much longer words than the other."""
    rng = random.Random(4)
    def text(least):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(least + rng.randrange(5))) for _ in range(200))

    rows = [(i, text(3), "xx", f"s{i % 10}") for i in range(400)] + [(i, text(18), "yy", f"s{i % 3}") for i in range(400, 490)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert all(r.kept for r in quality.judge_quality(spark, docs).collect())
