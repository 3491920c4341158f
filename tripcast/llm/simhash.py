"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Two 64-bit fingerprints at most ``max_bits`` apart agree on all but ``max_bits`` of any blocks they are
cut into. So each fingerprint is filed under every choice of ``blocks - max_bits`` whole blocks; a close
pair shares one of these files, where its distance is verified. Equal fingerprints are counted once
before that, and a file returns a spanning tree of its links instead of all pairs. Crowded files are split
by further bits in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage
from tripcast.llm.frames import components, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: 35 files of 27 or 28 bits for each fingerprint: few unrelated ones meet below some 10^8 distinct fingerprints.
BLOCKS = 7
#: Counters for the sizes of files, and the size above the usual from which a file is split.
SLOTS = 1 << 20
CROWDED = 1 << 16
SEED = 42
HASH_AT_ONCE = 1 << 16
ONES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of the space-joined word shingles of a text, in pieces of bounded size."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))[words - 1 :]
    if not len(ends):
        ends = np.array([len(joined)])
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASH_AT_ONCE):
        piece = zip(starts[at : at + HASH_AT_ONCE].tolist(), ends[at : at + HASH_AT_ONCE].tolist(), strict=False)
        yield np.array([digest(joined[i:j], SEED) for i, j in piece], np.uint64)


def bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set between successive ``starts`` (no segment is empty)."""
    # Eight counters of eight bits are added at once, so a segment is cut every 255 hashes.
    sizes = np.diff(np.append(starts, len(hashes)))
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    cuts = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    out = np.empty((len(starts), 8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & ONES, cuts).astype("<u8").view(np.uint8).reshape(-1, 8)
        out[:, :, bit] = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
    return out.reshape(-1, 64)


def majority(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The fingerprints whose bits are set in over half of ``n`` hashes."""
    return np.packbits(2 * counts > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.zeros(batch.num_rows, np.uint64)
        rows, held, size = [], [], 0

        def settle(rows=rows, held=held, prints=prints):
            if rows:
                n = np.array([len(x) for x in held])
                prints[rows] = majority(bit_counts(np.concatenate(held), np.cumsum(n) - n), n)
                rows.clear()
                held.clear()

        for row, text in enumerate(batch.column("text")):
            raw = text.as_buffer() if text.is_valid else None
            pieces = shingle_hashes(raw.to_pybytes(), words) if raw is not None else iter(())
            first, second = next(pieces, None), next(pieces, None)
            if second is not None:  # a very long text is counted piece by piece
                zero = np.zeros(1, np.int64)
                counts, n = bit_counts(first, zero) + bit_counts(second, zero), len(first) + len(second)
                for piece in pieces:
                    counts, n = counts + bit_counts(piece, zero), n + len(piece)
                prints[row] = majority(counts, np.array([n]))[0]
            elif first is not None:
                rows.append(row)
                held.append(first)
                size += len(first)
                if size > 1 << 18:
                    settle()
                    size = 0
        settle()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print: long) for every row of ``docs``; a text without words has fingerprint 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(fingerprint_batches, words=words), f"doc_id {kind}, print long"
    )


def tree_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all pairs at most ``max_bits`` apart would: a tree for each component."""
    found, todo, left = [], [], prints
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
            continue
        here = todo.pop()
        near = np.bitwise_count(left ^ here) <= max_bits
        if near.any():
            reached, left = left[near], left[~near]
            found.append((np.full(len(reached), here), reached))
            todo.extend(reached)
    return found


def link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each file of fingerprints; the rows come sorted by file, which may span batches."""
    held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def linked(part, block, prints):
        new = np.flatnonzero((np.diff(part) != 0) | (np.diff(block) != 0)) + 1
        starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(prints)]))
        size = ends - starts
        two = starts[size == 2]
        close = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        found = [(prints[close], prints[close + 1])]
        for s, e in zip(starts[size > 2].tolist(), ends[size > 2].tolist(), strict=True):
            found += tree_links(prints[s:e], max_bits)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        now = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "block", "print")]
        now[2] = now[2].view(np.uint64)
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now, strict=True)]
        if not len(now[0]):
            continue
        # The last file may go on in the next batch.
        last = int(np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))[-1:].sum()) + 1
        last = last if (now[0][0], now[1][0]) != (now[0][-1], now[1][-1]) else 0
        held = tuple(x[last:] for x in now)
        if last:
            yield linked(*(x[:last] for x in now))
    if held is not None:
        yield linked(*held)


def signed(mask: int) -> int:
    """The 64-bit pattern as a signed number."""
    return mask - (1 << 64) if mask >> 63 else mask


def file_masks(max_bits: int, blocks: int) -> list[tuple[int, list[int]]]:
    """The bits on which the fingerprints of each file agree, and the bit sets into which a crowded one is split.

    A close pair in a file differs in at most ``max_bits`` of its other bits. Cut into one piece more than that, they
    agree on at least one piece, so the pair still meets.
    """
    edge = [64 * i // blocks for i in range(blocks + 1)]
    out = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edge[i + 1]) - (1 << edge[i]) for i in chosen)
        other = [1 << i for i in range(64) if not mask >> i & 1]
        cut = [len(other) * i // (max_bits + 1) for i in range(max_bits + 2)]
        out.append((signed(mask), [signed(mask + sum(other[i:j])) for i, j in pairwise(cut)]))
    return out


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """(a, b) links between distinct fingerprints (column ``print``), enough to join all that are close.

    Files are counted in ``SLOTS`` slots. Those in a slot that stands out are split by a further piece of the
    fingerprint, so no task has to hold and compare a file in which very many fingerprints meet by chance.
    """
    masks = file_masks(max_bits, blocks)
    files = prints.select(F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m).cast("long")) for m, _ in masks))).alias("part", "block"), "print")
    files = files.withColumn("slot", F.pmod(F.xxhash64("part", "block"), F.lit(SLOTS)))
    usual = len(masks) * prints.count() / SLOTS
    # Fewer than half of the slots can hold over twice the usual number, which bounds what is broadcast.
    crowded = files.groupBy("slot").count().where(F.col("count") > CROWDED + 2 * usual).select("slot", F.lit(True).alias("crowded"))
    finer = F.array(*(F.array(*(F.lit(m).cast("long") for m in split)) for _, split in masks))
    pieces = F.when(F.col("crowded"), F.transform(finer[F.col("part")], lambda m: F.col("print").bitwiseAND(m)))
    return (
        files.join(F.broadcast(crowded), "slot", "left")
        .select("part", F.posexplode(F.coalesce(pieces, F.array("block"))).alias("piece", "block"), "print")
        .select((F.col("part") * (max_bits + 1) + F.col("piece")).alias("part"), "block", "print")
        .repartition("part", "block")
        .sortWithinPartitions("part", "block")
        .mapInArrow(partial(link_batches, max_bits=max_bits), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    ``docs`` needs ``doc_id`` (a number) and ``text``; other columns are ignored. Returns one row per row
    of ``docs``: doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest doc_id that can be
    reached over links of at most ``max_bits`` differing bits, itself included). NULL, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows stay repeated. A row without doc_id
    takes part; its group is named by the others, or NULL if none has an id.
    """
    prints = stage(spark, fingerprints(docs, words), "simhash", "fingerprints")
    distinct = stage(spark, prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash", "distinct")
    roots = components(spark, close_links(distinct, max_bits, blocks), "simhash")
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows are told apart by all their columns, so ids may be repeated or missing. A row without doc_id stays only if
    no other of its group has one.
    """
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("hash")
    )
    groups = near_duplicate_groups(spark, docs.select(row.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"))
