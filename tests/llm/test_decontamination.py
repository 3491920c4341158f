"""Items found in documents against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from tripcast.llm import decontamination


def slow(text, n=5):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    def new(n):
        return [rng.choice(["É", "the", "Of", *(f"w{i}" for i in range(60))]) for _ in range(n)]

    items = [new(n) for n in (1, 3, 4, 5, 6, 9, 12, 30, 30, 80, 400)]
    docs = [None, "", " .,", "the", "é"]
    for _ in range(150):
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            item[rng.randrange(len(item))] = rng.choice(["x", "the"])
        docs.append(rng.choice([" ", ", ", "\n"]).join([*new(rng.choice([0, 5, 900])), *item, *new(rng.choice([0, 40]))]))
    items = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "?!"), (None, "w1 w2 w3 w4 w5 w6")]
    rows = [*enumerate(docs), (5, docs[5]), (None, items[8][1])]
    expected = []
    for d, text in rows:
        for i, t in items:
            want = slow(t)
            held = slow(text, len(next(iter(want), "?")))  # a short item is looked for at its own length
            if want and len(want & held) >= 0.8 * len(want):
                expected.append((d, i, len(want & held)))
    a = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    b = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id int")
    for size in (decontamination.BLOCK_BYTES, 1000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        out = [(r.doc_id, r.item_id, r.shared) for r in decontamination.find_items(a, b).collect()]
        assert sorted(out, key=str) == sorted(expected, key=str)
    assert decontamination.find_items(a, b.limit(0)).count() == decontamination.find_items(a.limit(0), b).count() == 0
