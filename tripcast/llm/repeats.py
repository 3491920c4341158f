"""Remove text that occurs more than once in a corpus: every byte of a repeated string of ``LENGTH`` bytes.

A suffix array over all positions of a corpus would have to hold, for each byte, the text after it. Here only
the suffixes that may repeat are sorted:

1. Every window of ``LENGTH`` bytes is filed under the string of ``GRAM`` bytes in it with the smallest hash.
   Equal windows choose the same string at the same place, so they meet. Neighbouring windows mostly choose
   the same one and travel as one piece, without its text: position, hash of the string, hash of the piece.
2. Windows whose string occurs nowhere else are done. So are pieces that recur as a whole.
3. Only the rest need their text. It is cut from the documents, brought together, and its suffixes are sorted
   (:mod:`tripcast.llm.suffix_sort`); neighbours in that order that agree in ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.catalog.common import stage
from tripcast.llm.frames import SpanHashes, flat_text, mixed, read_table, text_runs
from tripcast.llm.suffix_sort import sort_suffixes

LENGTH = 200
GRAM = 64
#: Windows are brought together by the text that this many neighbours of them share.
BLOCK = 24
#: Pieces around one string beyond which their windows are compared by hash, so that no task holds all their texts.
MANY = 1 << 16
RUN = 1 << 18
POSITION = np.uint64((1 << 19) - 1)
#: Pieces looked through for copies before they are shuffled.
FILED_AT_ONCE = 1 << 16
#: Suffixes sorted at once.
SORT_AT_ONCE = 1 << 20
CUT = T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())


def window_pieces(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash of the chosen string, hash of the piece, first window, windows, place of the string) of each piece.

    ``raw`` holds documents one after another, from ``starts`` on (one more at the end); no window crosses them.
    """
    n = len(raw)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none, none
    hashes = SpanHashes(raw)
    grams = hashes.grams(GRAM)
    least = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    wide, span = LENGTH - GRAM + 1, 1
    while span * 2 <= wide:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < wide:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    chosen = (least & POSITION).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)  # windows that start and end in one document
    long = np.flatnonzero(np.diff(starts) >= LENGTH)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, starts[long + 1] - LENGTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside)[: len(chosen)])
    if not len(valid):
        return none, none, none, none, none
    chosen = chosen[valid]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(valid) != 1) | (np.diff(chosen) != 0))))
    first, windows, place = valid[new], np.diff(np.append(new, len(valid))), chosen[new]
    piece = hashes(first, first + windows + LENGTH - 1)
    return grams[place].view(np.int64), piece.view(np.int64), first, windows, place


PIECES = "key long, n_bytes int, file long, piece long, first int, windows int, place int, twice boolean"


def filed(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Pieces of some of a batch's texts, with the hash each is filed under.

    A piece that recurs among them is known to repeat. One copy stands for it in the file of its string, marked
    ``twice``; the others only need to be kept, so they get files of their own and never crowd a common string's.
    """
    of, gram, piece, first, windows, place = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((piece, gram))
    same = (np.diff(gram[order]) == 0) & (np.diff(piece[order]) == 0)
    copy, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
    copy[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    own = mixed(piece.view(np.uint64) + np.arange(len(piece), dtype=np.uint64)).view(np.int64)
    rows = pa.array(of)
    numbers = (pa.array(x.astype(np.int32)) for x in (first, windows, place))
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(rows), batch.column("n_bytes").take(rows), pa.array(np.where(copy, own, gram)), pa.array(piece), *numbers, pa.array(twice)],
        ["key", "n_bytes", "file", "piece", "first", "windows", "place", "twice"],
    )


def piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[tuple[np.ndarray, ...]] = []
        size = 0
        for row, end, raw, starts in text_runs(batch.column("text"), RUN):
            # A longer text is taken in parts that overlap by all but one byte of a window.
            for part in range(0, max(1, len(raw) - LENGTH + 1), RUN) if end == row + 1 else (0,):
                some = raw[part : part + RUN + LENGTH - 1]
                gram, piece, first, windows, place = window_pieces(some, np.minimum(starts, len(some)))
                of = np.searchsorted(starts, first, side="right") - 1
                shift = part - starts[of]
                found.append((row + of, gram, piece, first + shift, windows, place + shift))
                size += len(of)
                if size >= FILED_AT_ONCE:
                    yield filed(batch, found)
                    found, size = [], 0
        if size:
            yield filed(batch, found)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the pieces asked for, in blocks of windows, each with a hash of what all its windows share.

    Of pieces whose string has very many, each window comes alone and without text: ``core`` and ``window`` are two
    hashes of it. Blocks have no ``window``.
    """
    names = ["core", "key", "n_bytes", "first", "turn", "known", "window", "text"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
    for batch in batches:
        out: list[tuple] = []
        size = 0
        for doc, key, n_bytes, asks in zip(batch.column("doc"), *(batch.column(c).to_pylist() for c in ("key", "n_bytes", "asks")), strict=True):
            text = memoryview(doc["text"].as_buffer())
            for ask in asks:
                first, last, place = ask["first"], ask["first"] + ask["windows"] - 1, ask["place"]
                if ask["many"]:
                    for at in range(first, last + 1):
                        high, low = divmod(xxhash.xxh3_128_intdigest(text[at : at + LENGTH]), 1 << 64)
                        out.append((high - (1 << 63), key, n_bytes, at, 0, ask["known"], low - (1 << 63), b""))
                    size += (last - first + 1) * LENGTH
                    continue
                for block in range((place - last) // BLOCK, (place - first) // BLOCK + 1):
                    low, high = place - block * BLOCK - BLOCK + 1, place - block * BLOCK
                    core = xxhash.xxh3_64_intdigest(text[high : max(low + LENGTH, place + GRAM)], block) - (1 << 63)
                    low, high = max(low, first), min(high, last)
                    out.append((core, key, n_bytes, low, place - low, ask["known"], None, bytes(text[low : high + LENGTH])))
                    size += high - low + LENGTH
            if size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def repeated_runs(table: pa.Table) -> pa.RecordBatch:
    """Runs of repeated windows among blocks sorted by ``core``; ``lo`` and ``hi`` bound the bytes they cover."""
    column = {c: table.column(c).to_numpy() for c in ("core", "key", "n_bytes", "first", "turn", "known")}
    new = np.concatenate(([True], np.diff(column["core"]) != 0))
    shared = ~(new & np.append(new[1:], True))
    table = table.filter(pa.array(shared)).combine_chunks()
    column = {k: x[shared] for k, x in column.items()}
    group = np.cumsum(new)[shared]
    found: list[tuple] = []
    if len(group):
        raw, starts = flat_text(table.column("text").chunk(0))
        windows = np.diff(starts) - LENGTH + 1
        # A block's windows are told apart by their distance from the chosen string: only equal ones can match.
        step = max(1, SORT_AT_ONCE // len(group))
        for low in range(0, BLOCK, step):
            turn = column["turn"] % BLOCK
            a, b = np.maximum(0, turn - low - step + 1), np.minimum(windows, turn - low + 1)
            n = np.maximum(0, b - a)
            of = np.repeat(np.arange(len(n)), n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + a[of]
            order, fresh = sort_suffixes(raw, starts[of] + nth, group[of] * BLOCK + turn[of] - nth, LENGTH)
            again = np.empty(len(of), bool)
            again[order] = ~(fresh & np.append(fresh[1:], True))[: len(of)]
            hit = np.flatnonzero(again & ~column["known"][of])
            if len(hit):
                cut = np.concatenate(([True], (np.diff(of[hit]) != 0) | (np.diff(nth[hit]) != 1)))
                s, e = hit[cut], hit[np.append(cut[1:], True)]
                lo, hi = column["first"][of[s]] + nth[s], column["first"][of[e]] + nth[e] + LENGTH
                found.append((column["key"][of[s]], column["n_bytes"][of[s]], lo, hi))
    key, n_bytes, lo, hi = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(n_bytes.astype(np.int32)), pa.array(lo.astype(np.int64)), pa.array(hi.astype(np.int64))],
        ["key", "n_bytes", "lo", "hi"],
    )


def equal_windows(table: pa.Table) -> pa.RecordBatch:
    """The single windows, sorted by their hashes, that equal a neighbour."""
    same = np.logical_and(*(np.diff(table.column(c).to_numpy()) == 0 for c in ("core", "window")))
    again = np.append(same, False) | np.concatenate(([False], same))
    hit = again & ~table.column("known").to_numpy()
    key, n_bytes, first = (table.column(c).to_numpy()[hit] for c in ("key", "n_bytes", "first"))
    lo = first.astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, n_bytes, lo, lo + LENGTH)], ["key", "n_bytes", "lo", "hi"])


def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`repeated_runs` over a sorted partition, in runs of whole groups, and :func:`equal_windows` as they come."""
    held: list[pa.RecordBatch] = []
    before: list[pa.RecordBatch] = []  # the last single window; the next batch may start with its equal
    for batch in batches:
        single = batch.column("window").is_valid()
        if single.true_count:
            windows = batch.filter(single)
            yield equal_windows(pa.Table.from_batches([*before, windows]))
            before = [windows.slice(windows.num_rows - 1)]
            batch = batch.filter(pc.invert(single))
        core = batch.column("core").to_numpy()
        if held and len(core) and held[-1].column("core")[-1].as_py() != core[0]:
            yield repeated_runs(pa.Table.from_batches(held))
            held = []
        new = np.flatnonzero(np.diff(core)) + 1
        if len(new):
            yield repeated_runs(pa.Table.from_batches([*held, batch.slice(0, int(new[-1]))]))
            held, batch = [], batch.slice(int(new[-1]))
        if batch.num_rows:
            held.append(batch)
    if held:
        yield repeated_runs(pa.Table.from_batches(held))


@F.arrow_udf(CUT)
def without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without the union of its spans, each packed as start * 2^32 + end."""
    kept, removed, runs = [], [], []
    for value, packed in zip(text, spans, strict=True):
        raw = memoryview(value.as_buffer()) if value.is_valid else memoryview(b"")
        if not packed.is_valid or not len(packed):
            kept.append(bytes(raw))
            removed.append(0)
            runs.append(0)
            continue
        both = np.sort(packed.values.to_numpy())
        lo, hi = both >> 32, np.maximum.accumulate(both & 0xFFFFFFFF)
        cut = np.concatenate(([True], lo[1:] > hi[:-1]))
        lo, hi = lo[cut], hi[np.append(cut[1:], True)]
        edges = [0, *np.column_stack((lo, hi)).ravel().tolist(), len(raw)]
        kept.append(b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
        removed.append(int((hi - lo).sum()))
        runs.append(len(lo))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"]
    )


@F.arrow_udf(T.StringType())
def sha256_hex(data: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(x.as_buffer() if x.is_valid else b"").hexdigest() for x in data], pa.string())


def drop_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the bytes of its text that are left.

    A byte goes if it lies in a string of 200 bytes that also starts anywhere else in ``docs``, the same text
    included; all occurrences go, the first too. Needs column ``text``; any others are carried in ``doc``, so
    their names cannot clash. Adds n_bytes, kept (binary, the remaining bytes in order), n_removed and n_spans
    (maximal removed runs). A NULL text counts as empty; texts under 200 bytes stay whole; repeated rows are
    repeats of each other.
    """
    # Rows are known by a hash of all their columns and their length: ids may be missing or repeated, and rows
    # equal in everything have equal results.
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.xxhash64("doc").alias("key"), F.octet_length(text).alias("n_bytes")
    )
    pieces = (
        keyed.where(f"n_bytes >= {LENGTH}")
        .select("key", "n_bytes", F.col("doc.text").alias("text"))
        .mapInArrow(piece_batches, PIECES)
    )
    file = Window.partitionBy("file").orderBy("piece")
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = F.lead("piece").over(file)
    pieces = (
        pieces.withColumns(
            {
                "known": F.col("twice")
                | F.coalesce(F.lag("piece").over(file) == F.col("piece"), F.lit(False))
                | F.coalesce(after == F.col("piece"), F.lit(False)),
                "ask": (F.min("piece").over(whole) != F.max("piece").over(whole))
                & F.coalesce(after != F.col("piece"), F.lit(True)),
                "many": F.count("*").over(whole) > MANY,
            }
        )
        .where("known or ask")
        .select("key", "n_bytes", "first", "windows", "place", "known", "ask", "many")
    )
    pieces = stage(spark, pieces, "repeats", "pieces")

    # One exchange of the texts serves both joins: whole rows pass through each.
    keyed = keyed.repartition("key", "n_bytes")
    asks = pieces.where("ask").groupBy("key", "n_bytes").agg(F.collect_list(F.struct("first", "windows", "place", "known", "many")).alias("asks"))
    found = (
        keyed.join(asks, ["key", "n_bytes"])
        .select("doc", "key", "n_bytes", "asks")
        .mapInArrow(cut_batches, "core long, key long, n_bytes int, first int, turn int, known boolean, window long, text binary")
        .repartition("core")
        .sortWithinPartitions("core", "window")
        .mapInArrow(sort_batches, "key long, n_bytes int, lo long, hi long")
    )
    known = pieces.where("known").selectExpr("key", "n_bytes", "bigint(first) lo", f"bigint(first + windows - 1 + {LENGTH}) hi")
    spans = known.union(found).groupBy("key", "n_bytes").agg(F.collect_set(F.expr("shiftleft(lo, 32) + hi")).alias("spans"))
    return (
        keyed.join(spans, ["key", "n_bytes"], "left")
        .select("doc", "n_bytes", without(F.col("doc.text"), F.col("spans")).alias("cut"))
        .select("doc", F.col("n_bytes").cast("long").alias("n_bytes"), "cut.*")
    )


@F.arrow_udf(T.StringType())
def readable(data: pa.Array) -> pa.Array:
    """UTF-8 text of bytes; characters that were cut in two are left out."""
    return pa.array([x.as_buffer().to_pybytes().decode(errors="ignore") if x.is_valid else None for x in data], pa.string())


def keep_unrepeated_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with only the text that :func:`drop_repeats` leaves, and ``n_chars`` set to its length."""
    left = F.when(F.col("doc.text").isNotNull(), readable("kept"))
    columns = {"text": left, "n_chars": F.length(left).cast(docs.schema["n_chars"].dataType)}
    return drop_repeats(spark, docs).select(*(columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what is left of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeats(spark, docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", sha256_hex("kept").alias("kept_sha256")
    )
