"""Find test items inside documents: MinHash containment search, verified by exact shingle containment.

An item is found in a document that holds at least ``SHARE`` of its distinct word shingles. Documents are long
and items short, so a sketch of the document would nearly always miss the item. Instead each item is sketched
by its smallest shingle hashes, and every shingle of a document is looked up. Items are partitioned by size, for
the sketch must grow with it: an item of n shingles that may miss m of them gets m + 1 hashes, so at least one
of these is in every document that holds the item, and no item is missed. Hits are verified on the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.llm.frames import SpanHashes, lowered, mixed, read_table, text_runs, word_spans

WORDS = 5
SHARE = 0.8
#: Bytes of item texts sent to the executors at once; a larger set of items is searched in blocks.
BLOCK_BYTES = 32 << 20
RUN = 1 << 18


def shingles(raw: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``words`` words; a text with fewer has one of all its words."""
    text = lowered(raw)
    doc, first, last = word_spans(raw, starts)
    word = SpanHashes(text)(first, last)
    n = np.bincount(doc, minlength=len(starts) - 1)
    word = np.concatenate((word, np.zeros(words, np.uint64)))
    total = np.zeros(len(doc), np.uint64)
    short = n[doc] < words
    for i in range(words):
        inside = np.ones(len(doc), bool) if i == 0 else np.concatenate((doc[i:] == doc[:-i], np.zeros(min(i, len(doc)), bool)))[: len(doc)]
        total = np.where(inside, mixed(total + word[i : i + len(doc)]), total)
    begins = np.concatenate(([True], doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, bool)
    ends = np.cumsum(n)[doc]
    whole = np.where(short, begins, np.arange(len(doc)) + words <= ends)
    return doc[whole], total[whole]


def word_shingles(text: str, words: int) -> set[tuple[bytes, ...]]:
    """The distinct shingles themselves."""
    raw = np.frombuffer(text.encode(), np.uint8)
    low = lowered(raw).tobytes() if len(raw) else b""
    _, first, last = word_spans(raw, np.array([0, len(raw)]))
    found = [low[i:j] for i, j in zip(first.tolist(), last.tolist(), strict=True)]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


class Items(NamedTuple):
    ids: list
    shingles: list[set]
    words: list[int]  # in a shingle of each item
    sketch: np.ndarray  # sorted hashes
    item: np.ndarray  # the item of each


def sketched(rows: list, words: int, share: float) -> Items:
    """Sketches of items; the number of hashes is set for each size, so that no match can miss them all."""
    sets = [word_shingles(r.text or "", words) for r in rows]
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, r in enumerate(rows):
        raw = np.frombuffer((r.text or "").encode(), np.uint8)
        if sets[i]:
            h = np.unique(shingles(raw, np.array([0, len(raw)]), words)[1])
            least = -int(-share * len(h) // 1)  # shingles that a match holds at least
            h = h[: len(h) - least + 1]
            hashes.append(h)
            owner.append(np.full(len(h), i))
    sketch, item = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(sketch, kind="stable")
    return Items([r.item_id for r in rows], sets, [len(next(iter(s), ())) for s in sets], sketch[order], item[order])


def matches(texts: pa.Array, items: Items, share: float) -> list[tuple[int, int, int, float]]:
    """(row, item, shared shingles, containment) of each item found in each text."""
    low = np.zeros(1 << 20, bool)
    low[(items.sketch & np.uint64(0xFFFFF)).astype(np.int64)] = True
    lengths = sorted(set(items.words) - {0})
    out = []
    for row, _, raw, starts in text_runs(texts, RUN) if lengths else ():
        found = [shingles(raw, starts, n) for n in lengths]
        doc, h = (np.concatenate(x) for x in zip(*found, strict=True)) if len(found) > 1 else found[0]
        may = np.flatnonzero(low[(h & np.uint64(0xFFFFF)).astype(np.int64)])
        a, b = (np.searchsorted(items.sketch, h[may], side=s) for s in ("left", "right"))
        of = np.repeat(doc[may], b - a)
        at = np.repeat(a, b - a) + np.arange(len(of)) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
        last, held = None, set()
        hits = set(zip(of.tolist(), items.item[at].tolist(), strict=True))
        for d, n, i in sorted((d, items.words[i], i) for d, i in hits):
            if (d, n) != last:
                last, held = (d, n), word_shingles(texts[row + d].as_py(), n)
            wanted = items.shingles[i]
            shared = len(wanted & held)
            if shared >= share * len(wanted):
                out.append((row + d, i, shared, shared / len(wanted)))
    return out


def search_batches(batches: Iterator[pa.RecordBatch], items: Items, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if out := matches(batch.column("text"), items, share):
            rows, found, shared, part = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array([items.ids[i] for i in found]), pa.array(shared, pa.int64()), pa.array(part, pa.float64())],
                ["doc_id", "item_id", "shared", "containment"],
            )


def item_blocks(items: DataFrame, words: int, share: float) -> Iterator[Items]:
    """Sketches of all items, in blocks of bounded size."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        some = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield sketched(some.collect(), words, share)


def find_items(docs: DataFrame, items: DataFrame, words: int = WORDS, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, shared, containment) of every document that holds an item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Words are runs of
    letters and digits, without regard to case; ``shared`` counts the item's distinct shingles of ``words``
    words in the document, and ``containment`` is their share, ``share`` or more. An item with fewer words
    is one shingle, found wherever these words follow one another: a one-word item is in every text with that word.
    An item without words never matches. Repeated rows match as often as they occur.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    parts = [
        docs.select("doc_id", "text").mapInArrow(
            partial(search_batches, items=block, share=share), f"{kinds}, shared long, containment double"
        )
        for block in item_blocks(items, words, share)
    ]
    return reduce(DataFrame.union, parts)


def holds_none(items: Items, share: float):
    """A function from a text column to whether no item is found in it."""

    @F.arrow_udf(T.BooleanType())
    def clean(texts: pa.Array) -> pa.Array:
        out = np.ones(len(texts), bool)
        out[[row for row, *_ in matches(texts, items, share)]] = False
        return pa.array(out)

    return clean


def drop_holders(docs: DataFrame, items: DataFrame, words: int = WORDS, share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_items` finds no item, with all their columns."""
    for block in item_blocks(items, words, share):
        docs = docs.where(holds_none(block, share)("text"))
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
