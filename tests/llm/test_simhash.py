"""SimHash groups against a brute-force version. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tripcast.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_groups(rows, prints, max_bits):
    name = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and name[i] != name[j]:
                name = [name[j] if x == name[i] else x for x in name]
    least = {}
    for (doc, _), g in zip(rows, name, strict=True):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    return [least.get(g) for g in name]


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["Ä", "the", "of", "X y", "naïve", *(f"w{i}" for i in range(300))]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 30, 400]))] for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One\x0btwo"]
    for b in base:
        for _ in range(6):
            copy = list(b)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\r\n "]).join(copy))
    rows = list(enumerate(texts, 100))
    return [*rows, rows[7], (None, texts[9]), (None, "a text of its own, without any number")]


@pytest.mark.parametrize(("max_bits", "crowded"), [(4, simhash.CROWDED), (2, simhash.CROWDED), (4, 1), (2, 0)])
def test_groups_equal_brute_force(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rows = made_up_rows(max_bits)
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, print int, part string")
    out = simhash.near_duplicate_groups(spark, docs, max_bits=max_bits).collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    expected = [(d, f"{p:016x}", g) for (d, _), p, g in zip(rows, prints, slow_groups(rows, prints, max_bits), strict=True)]
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def test_keeps_one_row_of_each_group(spark):
    """Ids that are repeated or missing cost no text and keep no copy."""
    a, b, c, d = (" ".join(f"{x}{i * i % 97}" for i in range(80)) for x in "abcd")
    rows = [(1, a, "x"), (1, b, "x"), (1, b, "x"), (2, a, "y"), (None, a, "z"), (None, c, "x"), (None, c, "x"), (None, c, "y"), (3, d, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    out = simhash.keep_one_of_each(spark, docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, c), (1, a), (1, b), (3, d)]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_counted_whole(monkeypatch):
    text = " ".join(f"w{i * i % 977}" for i in range(3000))
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    monkeypatch.setattr(simhash, "HASH_AT_ONCE", 100)
    (out,) = simhash.fingerprint_batches(iter([batch]), 4)
    assert np.uint64(out.column("print")[0].as_py() & (2**64 - 1)) == slow_fingerprint(text)


def test_crowded_files_are_split(spark, monkeypatch):
    """Fingerprints that agree in half their bits, but are not close, no longer meet in one file."""
    rng = random.Random(5)
    values = [rng.getrandbits(32) for _ in range(2000)]
    pairs = [v ^ sum(1 << b for b in rng.sample(range(32), 4)) for v in values[:300]]
    prints = spark.createDataFrame([(v,) for v in {*values, *pairs}], "print long")
    largest = []
    for crowded in (simhash.CROWDED, 100):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        seen = {frozenset(r) for r in simhash.close_links(prints).collect()}
        assert all(frozenset(p) in seen for p in zip(values, pairs, strict=False))
        monkeypatch.setattr(simhash, "link_batches", file_sizes)
        largest.append(max(r.a for r in simhash.close_links(prints).collect()))
        monkeypatch.undo()
    assert largest[0] > 2000 > 10 * largest[1]


def file_sizes(batches, max_bits):
    """The size of each file instead of its links."""
    import pyarrow as pa

    sizes = Counter(x for b in batches for x in zip(b.column("part").to_pylist(), b.column("block").to_pylist(), strict=True))
    yield pa.RecordBatch.from_pydict({"a": list(sizes.values()), "b": [0] * len(sizes)})


def test_tree_links_join_chains():
    """Links reach across chains: neighbours are close, the ends are not."""
    chain = np.array([(1 << 3 * i) - 1 for i in range(12)], np.uint64)
    links = simhash.tree_links(chain, 3)
    assert sum(len(a) for a, _ in links) == len(chain) - 1
