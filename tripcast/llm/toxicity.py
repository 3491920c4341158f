"""Toxic documents by multiple-instance learning: labels are on documents, offence is in sentences.

A document is toxic if any sentence is. Each sentence gets a logistic score from the words and word
beginnings in it that are more common in toxic documents; the document's score is their noisy-or,
1 - product(1 - sentence score). Both are fitted together from document labels alone, and the sentence
scores then tell where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.catalog.common import stage
from tripcast.llm.frames import SpanHashes, first_by_hash, fold, lowered, read_table, text_runs, word_spans

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: Words and word beginnings the model may use, at most.
FEATURES = 4_000
BEGINNINGS = (4, 5, 6, 7, 8)
#: By how much the log-likelihood of the labels must rise with a feature: more than the best of some 10^5
#: features without meaning would reach by chance.
LEAST_GAIN = 10.0
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
RUN = 1 << 18
SCORE = T.StructType().add("score", T.DoubleType()).add("offending", T.ArrayType(T.StringType()))
STOPS = np.zeros(256, bool)
STOPS[[0x0A, 0x21, 0x2E, 0x3F]] = True


class Sentences(NamedTuple):
    """Sentences of some documents: the document of each, its first byte and the features in it."""

    doc: np.ndarray
    start: np.ndarray
    of: np.ndarray  # sentence of each feature
    feature: np.ndarray


def sentences(raw: np.ndarray, starts: np.ndarray) -> Sentences:
    """Split documents after line ends and ``.!?``; a feature is the hash of a word or of its beginning."""
    text = lowered(raw)
    doc, first, last = word_spans(raw, starts)
    part = np.cumsum(np.concatenate(([0], STOPS[raw])))[first]
    new = np.ones(len(first), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
    of = np.cumsum(new) - 1
    hashes, length = SpanHashes(text), last - first
    found, owner = [hashes(first, last)], [of]
    for n in BEGINNINGS:
        live = np.flatnonzero(length >= n)
        found.append(hashes(first[live], first[live] + n) + np.uint64(n))
        owner.append(of[live])
    return Sentences(doc[new], first[new], np.concatenate(owner), np.concatenate(found).view(np.int64))


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature of a document once, with the document's label."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, _, raw, starts in text_runs(batch.column("text"), RUN):
            s = sentences(raw, starts)
            doc = s.doc[s.of]
            by = np.lexsort((s.feature, doc))
            doc, feature = doc[by], s.feature[by]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(feature[new]), pa.array(toxic[row + doc[new]])], ["feature", "toxic"])


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def known(s: Sentences, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sentence, index of the feature) for each feature of a sentence that the model has, once."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A small table of the hashes' low bits rules out most words before the exact search.
    low = np.zeros(1 << 16, bool)
    low[features & 0xFFFF] = True
    may = np.flatnonzero(low[s.feature & 0xFFFF])
    at = np.minimum(np.searchsorted(features, s.feature[may]), len(features) - 1)
    hit = features[at] == s.feature[may]
    pairs = np.unique(s.of[may[hit]] * len(features) + at[hit])
    return pairs // len(features), pairs % len(features)


def bag_batches(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its label, its number of sentences, and the known features in them."""
    for batch in batches:
        for row, end, raw, starts in text_runs(batch.column("text"), RUN):
            s = sentences(raw, starts)
            of, feature = known(s, features)
            cut = np.searchsorted(s.doc[of], np.arange(end - row + 1))
            lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(x, pa.int64())) for x in (of, feature)]
            n = pa.array(np.bincount(s.doc, minlength=end - row))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row, end - row), n, *lists], ["toxic", "n", "of", "feature"])


def fit(bags: list, features: np.ndarray, turns: int = 400, ridge: float = 1e-4) -> Model:
    """Sentence weights and bias with the best likelihood of the document labels under noisy-or, by Adam."""
    toxic = np.array([r.toxic for r in bags], float)
    if not toxic.any():
        return Model(features, np.zeros(len(features)), -14.0)
    n = np.array([r.n for r in bags], float)
    doc = np.repeat(np.arange(len(bags)), [len(r.of) for r in bags])
    own = np.concatenate([np.zeros(0, np.int64), *(np.asarray(r.of, np.int64) for r in bags)])
    feature = np.concatenate([np.zeros(0, np.int64), *(np.asarray(r.feature, np.int64) for r in bags)])
    _, first, sentence = np.unique(np.column_stack((doc, own)), axis=0, return_index=True, return_inverse=True)
    sentence, of = sentence.ravel(), doc[first]
    plain = n - np.bincount(of, minlength=len(bags))  # sentences without a known feature
    x = np.concatenate((np.full(len(features), 1.0), [-8.0]))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for turn in range(1, turns + 1):
        z = x[-1] + np.bincount(sentence, x[feature], minlength=len(of))
        p, p0 = 1 / (1 + np.exp(-np.clip(z, -30, 30))), 1 / (1 + np.exp(-x[-1]))
        clean = np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(bags)) + plain * np.log1p(-p0)
        prob = np.maximum(-np.expm1(clean), 1e-9)
        slope = np.where(toxic > 0, -np.minimum((1 - prob) / prob, 1e6), 1.0)
        g = slope[of] * p
        grad = np.append(np.bincount(feature, g[sentence], minlength=len(features)), g.sum() + (slope * plain * p0).sum())
        grad = grad / len(bags)
        grad[:-1] += ridge / max(1, len(features)) * x[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        x -= 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        x[:-1], x[-1] = np.maximum(x[:-1], 0), np.clip(x[-1], -14, -4)
    return Model(features, x[:-1], float(x[-1]))


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on at most ``SAMPLE`` labelled documents outside the held-out fold."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = first_by_hash(marked.where(fold("doc_id", FOLDS) != HELD_OUT), "doc_id", SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = stage(spark, sample, "toxicity", "sample")
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    rate = (totals.toxic + 1) / (totals.n + 2)
    seen = sample.mapInArrow(feature_batches, "feature long, toxic int").groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    )
    # How much likelier the labels become if the feature's documents have a rate of their own.
    share = F.expr("(toxic + 0.5D) / (n + 1)")
    gain = F.expr("toxic") * F.log(share / rate) + F.expr("n - toxic") * F.log((1 - share) / (1 - rate))
    telling = seen.where(share > 0.5).where(gain > LEAST_GAIN).orderBy(gain.desc(), "feature").limit(FEATURES)
    features = np.sort(np.array([r.feature for r in telling.select("feature").collect()], np.int64))
    bags = sample.mapInArrow(
        partial(bag_batches, features=features), "toxic int, n long, of array<long>, feature array<long>"
    )
    return fit(bags.collect(), features)


def scorer(model: Model, threshold: float = THRESHOLD):
    """A function from a text column to (score, offending): see :func:`score_documents`."""

    @F.arrow_udf(SCORE)
    def score(texts: pa.Array) -> pa.Array:
        scores, found, counts = [], [], []
        for row, end, raw, starts in text_runs(texts, RUN):
            s = sentences(raw, starts)
            of, feature = known(s, model.features)
            z = model.bias + np.bincount(of, model.weights[feature], minlength=len(s.doc))
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            clean = np.bincount(s.doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=end - row)
            scores.append(np.clip(-np.expm1(clean), 0, 1))
            bad = np.flatnonzero(p >= threshold)
            stop = np.minimum(np.append(s.start[1:], len(raw))[bad], starts[s.doc[bad] + 1])
            places = zip(s.start[bad].tolist(), stop.tolist(), strict=True)
            found += [raw[i:j].tobytes().decode(errors="ignore").strip() for i, j in places]
            counts.append(np.bincount(s.doc[bad], minlength=end - row))
        cut = np.concatenate(([0], *counts)).cumsum()
        places = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(found, pa.string()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *scores])), places], ["score", "offending"])

    return score


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document, learnt from ``labels`` (doc_id, toxic 0 or 1) outside the held-out fold.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per row of ``docs``: doc_id,
    score (0 to 1), offending (the sentences that score ``threshold`` or more alone). NULL and empty texts have
    no sentence and score 0. Labels without doc_id or value are ignored; of several for one document, 1 wins.
    With no toxic document to learn from, every score is close to 0.
    """
    score = scorer(learn(spark, docs, labels), threshold)
    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(scorer(learn(spark, docs, labels), threshold)("text")["score"] < threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the sentences at fault."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return score_documents(spark, docs, labels).select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
