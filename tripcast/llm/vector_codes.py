"""Compress vectors to a few bytes: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of the others, nearest first. The search
walks the list of the best entry so far and moves to the list of any better one it meets. Entries it has seen are
marked and not measured again. It stops at the first that lies more than twice as far from the best entry as that
does from the vector: by the triangle inequality none beyond can be nearer. Components are whole numbers, so all
distances and means are exact and no result depends on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm.frames import read_table, with_group_values

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are stored as whole numbers of this fraction.
SCALE = 4096


class Codebook(NamedTuple):
    """The entries for one part, and for each entry the others by distance."""

    entries: np.ndarray
    others: np.ndarray
    apart: np.ndarray  # squared distances to them

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
        np.fill_diagonal(apart, -1)  # each entry comes first in its own list, which then leaves it out
        others = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        return cls(entries, others, np.take_along_axis(apart, others, axis=1))


def nearest(vectors: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest entry, the lower one of two, and the squared distance to it."""
    n, k = len(vectors), len(book.entries)
    best = np.zeros(n, np.int64)
    error = ((vectors - book.entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((n, k), bool)
    seen[:, 0] = True
    live, at = np.arange(n if k > 1 else 0), np.zeros(n, np.int64)
    while len(live):
        here, place = best[live], at[live]
        going = book.apart[here, place] <= 4 * error[live]
        live, here, place = live[going], here[going], place[going]
        other = book.others[here, place]
        new = np.flatnonzero(~seen[live, other])
        row, entry = live[new], other[new]
        seen[row, entry] = True
        far = ((vectors[row] - book.entries[entry]) ** 2).sum(axis=1)
        better = (far < error[row]) | ((far == error[row]) & (entry < best[row]))
        at[live] += 1
        row, entry = row[better], entry[better]
        best[row], error[row], at[row] = entry, far[better], 0
        live = live[at[live] < k - 1]
    return best, error


def part_columns(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[np.ndarray]:
    """The vectors of a batch, cut into the parts that the codebooks are for."""
    widths = [book.entries.shape[1] for book in books]
    whole = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, sum(widths))
    return iter(np.split(whole, np.cumsum(widths)[:-1], axis=1))


def sum_batches(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    """One task's sums: for each part and entry its vectors' components and, last, their number."""
    total = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
    for batch in batches:
        for part, vectors in enumerate(part_columns(batch, books)):
            chosen, _ = nearest(vectors, books[part])
            belongs = (chosen == np.arange(len(total[part]))[:, None]).astype(np.int64)
            total[part] += belongs @ np.column_stack((vectors, np.ones(len(vectors), np.int64)))
    flat = np.concatenate([x.ravel() for x in total])
    used = np.flatnonzero(flat)
    yield pa.RecordBatch.from_pydict({"slot": used, "total": flat[used]})


def improved(books: list[Codebook], sums: dict[int, int]) -> list[Codebook]:
    """Each entry replaced by the mean of its vectors, rounded down; an unused one stays."""
    out, at = [], 0
    for book in books:
        k, width = book.entries.shape
        total = np.array([sums.get(at + i, 0) for i in range(k * (width + 1))], np.int64).reshape(k, width + 1)
        at += total.size
        used = total[:, -1:] > 0
        out.append(Codebook.of(np.where(used, total[:, :-1] // np.maximum(total[:, -1:], 1), book.entries)))
    return out


def code_batches(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [nearest(vectors, book) for vectors, book in zip(part_columns(batch, books), books, strict=True)]
        codes = np.column_stack([chosen for chosen, _ in found]).astype(np.uint8)
        columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])


class Compressed(NamedTuple):
    codes: DataFrame
    codebooks: list[np.ndarray]  # per part: one row of whole numbers for each entry


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> Compressed:
    """Codes of all vectors and the codebooks that they refer to.

    ``vectors`` needs vec_id, embedding (numbers) and label; other columns are ignored. Left out are rows whose
    embedding is NULL, empty, of another length than that of the smallest vec_id, or holds NULL or a number that is
    not finite. Components become whole numbers, ``scale`` to one, rounded down. Each part's codebook starts as that
    part of the ``entries`` (256 at most) smallest vec_ids and is refitted ``rounds`` times; fewer vectors make a
    smaller codebook. ``codes`` has one row per vector, repeated rows included: vec_id, label, code (one byte per
    part) and error (squared distance to what the code stands for, in whole numbers). So that errors fit 64 bits,
    components are held within limits of some 16,000 for vectors of 64 components, less for longer ones.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    first = rows.orderBy("vec_id", "embedding").select(F.size("embedding").alias("n")).first()
    length = first.n if first else parts
    limit = float(isqrt((1 << 60) // length) // 2)
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    rows = stage(spark, rows.where(F.size("embedding") == length).select("vec_id", "label", whole.alias("vector")), "vector_codes", "whole")
    start = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()] or [[0] * length]
    cuts = [length * i // parts for i in range(1, parts)]
    books = [Codebook.of(x) for x in np.split(np.array(start, np.int64), cuts, axis=1)]
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(partial(sum_batches, books=books), "slot long, total long")
        # As many rows as the codebooks have numbers.
        books = improved(books, {r.slot: r.total for r in sums.groupBy("slot").agg(F.sum("total").alias("total")).collect()})
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    codes = rows.mapInArrow(partial(code_batches, books=books), f"{kinds}, code binary, error long")
    return Compressed(codes, [book.entries for book in books])


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark, read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = codes.withColumn("labelled", F.coalesce(F.col("label").cast("string"), F.lit("")))
    codes = stage(spark, codes, "vector_codes", "codes")
    errors = stage(spark, codes.groupBy("labelled").agg(F.sum("error").alias("label_error")), "vector_codes", "labels")
    return with_group_values(codes, errors, "labelled", "vec_id").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
