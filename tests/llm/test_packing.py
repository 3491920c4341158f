"""Packing keeps every token once, in order, with little padding. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tripcast.llm import packing


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "naïve", "<|endoftext|>", "it's", "42", "½²", "日本語", "\r\n", "  ", "é", "😀", "\x00", "I'LL", "_x_", "٣٤"]
    texts = [None, "", " ", "a" * 5000, " " * 1_000_000, "x <|endoftext|> y", *(" ".join(rng.choices(words, k=rng.choice([1, 5, 90, 2000]))) for _ in range(250))]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "no id"), (None, None)]


def test_every_token_in_one_place(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, tail int, ids int")
    out = packing.pack_documents(spark, docs).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {d: [*encode.encode(t or "", add_special_tokens=False).ids, 0] for d, t in rows if d not in (None, rows[9][0])}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in expected.items():
        got = sorted(pieces[doc], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist() == ids
        assert [r.start for r in got] == np.cumsum([0, *(r.length for r in got)])[:-1].tolist()
        assert {r.doc_tokens for r in got} == {len(ids)}
    short = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
        short += at < 1024
    assert short <= 1
    assert sum(r.length for r in out) == sum(len(encode.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)


def test_counts_follow_the_histogram():
    """Lengths that pair up exactly are packed whole."""
    histogram = np.zeros(64, np.int64)
    histogram[[10, 54, 20, 24]] = 1000, 1000, 2000, 1000
    plan = packing.plan_sequences(histogram, 64)
    assert plan.used.sum() >= 0.95 * histogram.sum()
    x = packing.repeat_counts(packing.exact_fillings(64), histogram)
    assert (x >= 0).all()


def test_empty_table(spark):
    assert packing.pack_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
