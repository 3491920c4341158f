"""Language and toxicity on held-out documents, and on odd rows made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from tripcast.llm import language, toxicity


@pytest.mark.parametrize("scale,least", [("sf0.01", 0.95), ("sf0.1", 0.97)])
def test_held_out_languages(spark, data_root, scale, least):
    folder = os.path.join(data_root, scale)
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    out = [r for r in language.document_languages(spark, folder).collect()]
    assert len(out) == len(truth)
    right = [r.lang_pred == truth[r.doc_id] for r in out if r.held_out and truth[r.doc_id]]
    print(scale, np.mean(right), len(right))
    assert np.mean(right) >= least


def test_odd_texts_have_a_language(spark):
    rows = [(i, "the of and to in", "en") for i in range(20)] + [(i, "der die und das", "de") for i in range(20, 35)]
    rows += [(90, None, "en"), (91, "", "de"), (92, "12 !?", None), (93, "語", None), (None, "und das die der", None), (3, "the", "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    out = {r.doc_id: r for r in language.identify_languages(spark, docs).collect()}
    assert [out[i].lang_pred for i in (90, 91, 92, 93, None, 3)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in out.values())
    assert language.identify_languages(spark, docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(spark, docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang is null")).collect()} <= {"und"}


def test_texts_are_judged_alone():
    """Short texts, whose n-grams would reach into the next one; order and batches make no difference."""
    sample = pa.RecordBatch.from_pydict({"lang": ["de", "en"], "text": ["der die und das dem den", "the and of then that this"]})
    tables, names = np.zeros(1 << language.BITS, np.uint8), ["de", "en"]
    for batch in language.gram_batches(iter([sample])):
        for lang, gram in zip(batch.column("lang").to_pylist(), batch.column("gram").to_pylist(), strict=True):
            for at in language.positions(np.array([gram], np.uint32)):
                tables[at] |= np.uint8(1 << names.index(lang))
    filters = language.Filters(names, [tables], np.zeros(2))
    texts = ["d", "the", "er", "", "t", "der", None, "a", "und", "of", "é", "th"]

    def judged(order, size):
        rows = [(i, texts[i]) for i in order]
        batches = (pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in part], "text": pa.array([t for _, t in part], pa.string())}) for part in (rows[k : k + size] for k in range(0, len(rows), size)))
        return sorted((tuple(r.values()) for b in language.language_batches(batches, filters) for r in b.to_pylist()))

    whole = judged(range(len(texts)), len(texts))
    assert whole == judged(range(len(texts)), 1) == judged(range(len(texts) - 1, -1, -1), 5)


def test_every_language_is_learnt(spark):
    """Seventy made-up languages, each with words of its own; the last ones have the fewest documents."""
    def text(i):
        return " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{x}{y}" for x in "klmnop" for y in "qrstuv")

    rows = [(100 * i + j, text(i), f"l{i:02}") for i in range(70) for j in range(12 if i < 64 else 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r.doc_id: r.lang_pred for r in language.identify_languages(spark, docs).collect()}
    assert out == {doc: lang for doc, _, lang in rows}


@pytest.mark.parametrize("scale,least", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_toxicity(spark, data_root, scale, least):
    folder = os.path.join(data_root, scale)
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    out = toxicity.document_toxicity(spark, folder).collect()
    held = [(r.predicted, truth[r.doc_id]) for r in out if r.held_out and truth.get(r.doc_id) is not None]
    hit, said, real = (sum(x) for x in ([p & t for p, t in held], [p for p, _ in held], [t for _, t in held]))
    print(scale, "precision", hit / max(1, said), "recall", hit / real, len(held))
    assert 2 * hit / (said + real) >= least
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.predicted) for r in out)


def test_finds_the_sentence_at_fault(spark):
    """Made-up rows: the odd word 'grunk' marks toxic documents."""
    rows = [(i, f"All fine here {i}. Nothing at all!\nWords w{i} and more. " + ("You GRUNK you. " if i % 3 == 0 else "") + "Bye.") for i in range(300)]
    rows += [(900, None), (901, ""), (902, "grunk"), (None, "A grunk. Not here.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity.score_documents(spark, docs, labels).collect()}
    assert all((out[i].score >= 0.3) == (i % 3 == 0) for i in range(300))
    assert out[3].offending == ["You GRUNK you."] and out[None].offending == ["A grunk."]
    assert (out[900].score, out[901].score) == (0, 0) and out[902].score > 0.3
    none = toxicity.score_documents(spark, docs, labels.limit(0)).collect()
    assert max(r.score for r in none) < 0.3


def test_words_of_neighbouring_documents_stay_apart():
    raw = np.frombuffer(b"abcd.efghabcd", np.uint8)
    s = toxicity.sentences(raw, np.array([0, 0, 9, 13]))
    assert s.doc.tolist() == [1, 1, 2] and s.start.tolist() == [0, 5, 9]
    assert set(s.feature[s.of == 0]) == set(s.feature[s.of == 2])
