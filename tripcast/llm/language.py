"""Language of documents by n-gram filters that hold a bit for each language.

Each language's frequent n-grams go into a Bloom filter. The filters are bit-sliced: one table for
64 languages, whose entry at a position holds that position's bit of every filter, so one look-up tells which of
them know an n-gram.
For each language the n-grams it knows are counted, less those expected by false positives; most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm.frames import WORD, fold, lowered, read_table, sample_hash, segment_sums, text_runs, thinned

#: Labelled documents to learn from and n-grams kept for each language, at most.
SAMPLE = 4_000
GRAMS = 6_000
BITS = 18
FOLDS, HELD_OUT = 5, 0
RUN = 1 << 17
LETTER = regex.compile(r"\p{L}")
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))


def four_grams(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The four bytes from every position on, lower-cased, with anything between words and after a text as spaces."""
    text = np.where(WORD[raw], lowered(raw), np.uint8(0x20)).astype(np.uint32)
    grams, begins, ends = text.copy(), starts[:-1], starts[1:]
    for k in (1, 2, 3):
        after = np.full(len(text), 0x20, np.uint32)
        after[:-k] = text[k:]
        for back in range(1, k + 1):  # bytes of the next text
            after[(ends - back)[ends - back >= begins]] = 0x20
        grams |= after << np.uint32(8 * k)
    return grams


def gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, raw, starts in text_runs(batch.column("text"), 1 << 22):
            grams = four_grams(raw, starts)
            of = batch.column("lang").slice(row, end - row).dictionary_encode()
            lang = np.repeat(of.indices.to_numpy(), np.diff(starts)).astype(np.int64)
            both, n = np.unique(lang << 32 | grams, return_counts=True)
            names = of.dictionary.take(pa.array(both >> 32))
            yield pa.RecordBatch.from_arrays([names, pa.array(both & 0xFFFFFFFF), pa.array(n)], ["lang", "gram", "n"])


class Filters(NamedTuple):
    languages: list[str]  # the most common first, so that it wins a tie
    tables: list[np.ndarray]  # of 64 languages each, the last of the rest
    false_rate: np.ndarray


def positions(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * h) >> np.uint32(32 - BITS) for h in HASHES]


def bit_of(masks: np.ndarray, bit: int) -> np.ndarray:
    return masks >> masks.dtype.type(bit) & masks.dtype.type(1)


def learn(spark: SparkSession, docs: DataFrame) -> Filters:
    """Filters from at most ``SAMPLE`` documents of each language outside the held-out fold."""
    usable = docs.where("lang is not null and text is not null").where(fold("doc_id", FOLDS) != HELD_OUT)
    sizes = stage(spark, usable.groupBy("lang").agg(F.count("*").alias("n_docs")), "language", "sizes")
    languages = [r.lang for r in sizes.orderBy(F.desc("n_docs"), "lang").collect()]
    few = usable.select("doc_id", "lang").join(sizes, "lang").where(thinned("doc_id", SAMPLE, F.col("n_docs")))
    order = Window.partitionBy("lang").orderBy(sample_hash("doc_id"), "doc_id")
    chosen = few.select("doc_id", "lang", F.row_number().over(order).alias("nth"))
    # Stored, so that Spark knows whether it is small enough to spare the texts a shuffle.
    chosen = stage(spark, chosen.where(f"nth <= {SAMPLE}").select("doc_id").distinct(), "language", "chosen")
    sample = stage(spark, usable.join(chosen, "doc_id", "left_semi").select("lang", "text"), "language", "sample")
    counts = sample.mapInArrow(gram_batches, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = counts.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    tables = [np.zeros(1 << BITS, np.min_scalar_type((1 << min(64, len(languages) - i)) - 1)) for i in range(0, len(languages), 64)]
    number = {lang: i for i, lang in enumerate(languages)}
    for r in top.where(f"nth <= {GRAMS}").groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect():
        if r.lang in number:
            table = tables[number[r.lang] // 64]
            for at in positions(np.array(r.grams, np.uint32)):
                table[at] |= table.dtype.type(1 << number[r.lang] % 64)
    share = [float(np.mean(bit_of(tables[i // 64], i % 64))) for i in range(len(languages))]
    return Filters(languages, tables, np.array(share) ** len(HASHES))


def language_batches(batches: Iterator[pa.RecordBatch], filters: Filters) -> Iterator[pa.RecordBatch]:
    names = np.array([*filters.languages, "und"], object)
    for batch in batches:
        for row, end, raw, starts in text_runs(batch.column("text"), RUN):
            a, b = positions(four_grams(raw, starts))
            held = [table[a] & table[b] for table in filters.tables]
            n = np.diff(starts).astype(float)
            known = np.zeros((end - row, len(names)))
            for i, rate in enumerate(filters.false_rate):
                hits = segment_sums(bit_of(held[i // 64], i % 64), starts)
                known[:, i] = np.maximum(0, (hits - n * rate) / (1 - min(rate, 0.999)))
            best = known[:, :-1].argmax(axis=1) if len(names) > 1 else np.zeros(end - row, int)
            texts = batch.column("text").slice(row, end - row)
            speaks = np.array([bool(t.is_valid and LETTER.search(t.as_py())) for t in texts])
            score = known[np.arange(end - row), best] / np.maximum(known.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(np.where(speaks, names[best], "und"), pa.string()), pa.array(np.where(speaks, np.clip(score, 0, 1), 0.0))],
                ["doc_id", "lang_pred", "score"],
            )


def identify_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Language of every text, learnt from column ``lang`` outside the held-out fold.

    ``docs`` needs doc_id, text and lang; other columns are ignored, and doc_id and lang only choose what is
    learnt from. Returns one row per row of ``docs``: doc_id, lang_pred, score (share of the winner among the
    n-grams known to any language). A NULL text and one without a letter are ``und`` with score 0, as is every
    text if nothing can be learnt; a text with no known n-gram gets the most common language with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(language_batches, filters=learn(spark, docs)), f"doc_id {kind}, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
