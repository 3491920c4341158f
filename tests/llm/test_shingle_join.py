"""Groups of similar documents against a brute-force version. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.llm import shingle_join, signature_tree


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def slow_groups(rows, percent=85):
    sets = [slow_set(t) for _, t in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and name[i] != name[j] and 100 * len(a & b) >= percent * len(a | b):
                name = [name[j] if x == name[i] else x for x in name]
    least = {}
    for (doc, _), g in zip(rows, name, strict=True):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, name, strict=True)), key=str)


def made_up_rows(seed):
    """Copies with few to many changes, so that similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    words = ["Ä", "the", "Of", "naïve", *(f"w{i}" for i in range(400))]
    texts = [None, None, "", " \t\n", "one", "One", "one two", "ONE\x0btwo", "a b c d", "a b c d e f g h i", "a b c d e f g h i j"]
    for size in (12, 30, 31, 90, 300, 301, 900):
        base = rng.choices(words, k=size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(2 + size // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\r\n "]).join(copy[: len(copy) - rng.choice([0, 0, size // 9])]))
    rows = list(enumerate(texts, 100))
    return [*rows, rows[12], (None, texts[14]), (None, "a text of its own, without any number"), (100, texts[40])]


@pytest.mark.parametrize(("seed", "crowd", "percent"), [(1, 256, 85), (2, 3, 85), (3, 3, 60)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, crowd, percent):
    """A small crowd size deals the groups into chunks."""
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    monkeypatch.setattr(shingle_join, "TRIES", crowd)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, part int")
    out = shingle_join.similar_groups(spark, docs, percent=percent).collect()
    assert sorted(map(tuple, out), key=str) == slow_groups(rows, percent)


def test_no_second_search_without_untried_pairs(spark, monkeypatch):
    searches, search = [], shingle_join.checked_links
    monkeypatch.setattr(shingle_join, "checked_links", lambda *args: searches.append(args[-1]) or search(*args))
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(3)]
    out = shingle_join.similar_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == slow_groups(rows)
    assert searches == [shingle_join.TRIES]


def test_empty_table(spark):
    assert shingle_join.similar_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([60, 85, 95]))
def test_similar_sets_share_a_part_and_survive_the_tree(seed, percent):
    rng = np.random.default_rng(seed)
    sets = []
    for _ in range(6):
        base = np.unique(rng.integers(0, 1 << 64, rng.integers(1, 400), np.uint64))
        for _ in range(5):
            keep = base[rng.random(len(base)) > rng.choice([0, 0.05, 0.1])]
            sets.append(np.union1d(keep, rng.integers(0, 1 << 64, rng.integers(1, 2 + len(base) // 12), np.uint64)))
    want = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if shingle_join.similar(sets[i], sets[j], percent)}
    keys = [set(shingle_join.part_keys(s, percent).tolist()) for s in sets]
    assert all(keys[i] & keys[j] or np.array_equal(sets[i], sets[j]) for i, j in want)
    tree = signature_tree.SignatureTree(signature_tree.stacked([signature_tree.bitmap(s) for s in sets]), np.array([len(s) for s in sets]), np.zeros(len(sets), np.int64))
    found = [tuple(sorted(p)) for a, b in tree.pairs(percent) for p in zip(a.tolist(), b.tolist(), strict=True)]
    assert len(found) == len(set(found)) and want <= set(found)
