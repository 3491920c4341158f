"""Suffix sorting and removal of repeated text against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripcast.llm import repeats
from tripcast.llm.suffix_sort import sort_suffixes


@pytest.mark.parametrize("shallow", [0, 8, 24])
def test_sorts_like_python(shallow):
    rng = random.Random(shallow)
    unit = bytes(rng.choice(b"ab") for _ in range(90))
    text = b"".join(rng.choice([unit, unit[:40], bytes([rng.randrange(256)]), b"\x00\xff"]) for _ in range(120))
    length = 61
    at = np.array(rng.choices(range(len(text) - length), k=2000))
    group = np.array([rng.randrange(4) for _ in at])
    order, fresh = sort_suffixes(np.frombuffer(text, np.uint8), at, group, length, shallow)
    keys = [(int(group[i]), text[at[i] : at[i] + length]) for i in order]
    assert sorted(order.tolist()) == list(range(len(at)))
    assert keys == sorted(keys)
    assert fresh.tolist() == [i == 0 or keys[i] != keys[i - 1] for i in range(len(keys))]


def test_no_suffixes():
    order, fresh = sort_suffixes(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), 8)
    assert len(order) == len(fresh) == 0


def slow(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        gone = gone[:-1]
        runs = int(np.sum(gone & ~np.concatenate(([False], gone[:-1])))) if len(r) else 0
        yield len(r), int(gone.sum()), runs, bytes(np.frombuffer(r, np.uint8)[~gone])


def made_up_texts(seed):
    rng = random.Random(seed)
    def new(n):
        return "".join(rng.choice("abcdeé fgh\n") for _ in range(n))

    passages = [new(n) for n in (120, 190, 199, 200, 201, 230, 300, 900)]
    texts = [None, "", "short", "é" * 99, "é" * 100, "é" * 101, "x" * 500, "ab" * 150]
    for _ in range(60):
        texts.append("".join(rng.choice([new(rng.randrange(200)), rng.choice(passages), rng.choice(passages)[rng.randrange(90) :]]) for _ in range(5)))
    copy = texts[-1]
    return [*texts, copy, copy[:300] + "!" + copy[300:], copy[3:]]


@pytest.mark.parametrize("seed,many", [(1, repeats.MANY), (2, repeats.MANY), (3, repeats.MANY), (1, 0), (2, 6)])
def test_equals_brute_force(spark, seed, many, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", many)
    texts = made_up_texts(seed)
    rows = [(i, t, 1, b"?") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, kept binary")
    out = {r["doc"]["doc_id"]: r for r in repeats.drop_repeats(spark, docs).collect()}
    for i, (n_bytes, removed, runs, kept) in enumerate(slow(texts)):
        r = out[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (n_bytes, removed, runs, kept), i


def test_variants_around_a_common_passage_do_not_meet():
    """Each text goes on differently after the passage: only windows that are equal share a hash."""
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh") for _ in range(190))
    texts = [passage + "".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(50)]
    ask = {"first": 0, "windows": 21, "place": 60, "known": False, "many": True}
    rows = [{"doc": {"text": t}, "key": i, "n_bytes": len(t), "asks": [ask]} for i, t in enumerate(texts)]
    (out,) = repeats.cut_batches(iter([pa.RecordBatch.from_pylist(rows)]))
    assert max(Counter(out.column("core").to_pylist()).values()) == 1 and not any(out.column("text").to_pylist())


def test_long_text_in_parts(spark, monkeypatch):
    """A text beyond the size handled at once gives the same as a short one, within it and across texts."""
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh") for _ in range(400))
    filler = ["".join(rng.choice("abcdefghijklmnop") for _ in range(repeats.RUN - 150)) for _ in range(2)]
    texts = [filler[0] + passage + filler[1], "x" + passage + "y", None]
    out = repeats.drop_repeats(spark, spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    left = {r["n_bytes"]: (r["n_removed"], r["n_spans"]) for r in out}
    assert left == {len(texts[0]): (400, 1), 402: (400, 1), 0: (0, 0)}


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(6).choice("abcdefgh") for _ in range(250))
    docs = spark.createDataFrame([(None, text), (None, text), (3, None)], "doc_id long, text string")
    out = sorted((r["n_bytes"], r["n_removed"]) for r in repeats.drop_repeats(spark, docs).collect())
    assert out == [(0, 0), (250, 250), (250, 250)]
    assert repeats.drop_repeats(spark, docs.limit(0)).count() == 0
