"""Helpers shared by the text operators: text columns as flat bytes, stored steps, components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.catalog.common import stage

#: Text is worked on in runs of whole rows of about this many bytes, so arrays stay in the cache.
RUN_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text or binary column, and where each row starts (one more at the end). NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, starts) of successive runs of rows; a longer row makes a run alone."""
    raw, starts = flat_text(column)
    at, n = 0, len(column)
    while at < n:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + run_bytes, side="right")) - 1)
        end = min(end, n)
        yield at, end, raw[starts[at] : starts[end]], starts[at : end + 1] - starts[at]
        at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``starts``; empty segments give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def components(spark: SparkSession, links: DataFrame, job: str) -> DataFrame:
    """Connected components of ``links`` (a, b: long): one row (node, root) per linked node but the roots.

    Stars are contracted in turn: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The links stay in Spark, each turn is written to the shared folder, and the
    number of turns grows with the logarithm of a component's size. The minimum of a node's neighbours is
    summed before the shuffle, so a hub with very many neighbours loads no single task.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    edges, turn, before = stage(spark, edges, job, "links"), 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges
        before, turn = state, turn + 1
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        larger = (
            both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        ).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(smallest, "node")
        edges = (
            smaller.select(F.explode(F.array("node", "root")).alias("node"), F.col("m").alias("root"))
            .where("node <> root")
            .distinct()
        )
        edges = stage(spark, edges, job, f"links-{turn}")


#: Bytes of words: ASCII letters and digits, and every byte of longer characters.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lowered(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the capitals U+00C0 to U+00DE in lower case; no length changes."""
    out = _LOWER[raw]
    lead = np.flatnonzero(raw[:-1] == 0xC3) + 1
    follow = out[lead]
    out[lead] = np.where((follow >= 0x80) & (follow <= 0x9E) & (follow != 0x97), follow + np.uint8(32), follow)
    return out


def sample_hash(key: str) -> Column:
    """A hash of ``key`` to sample by; NULL keys have one too."""
    return F.xxhash64(F.lit("sample"), key)


def thinned(key: str, n: int, rows: Column | int) -> Column:
    """Whether a row is among about twice ``n`` of ``rows`` rows; true for all if there are fewer."""
    return F.pmod(sample_hash(key), F.lit(1 << 30)) * rows <= 2.0 * n * (1 << 30)


def first_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, chosen by a hash of ``key``: the same ones each time, and like a random sample.

    The rows are thinned out before they are sorted, so what meets in one place is bounded by ``n``. Rows with
    equal keys share a hash: if one key holds most rows, ``n`` may not be reached.
    """
    return rows.where(thinned(key, n, rows.count())).orderBy(sample_hash(key), key).limit(n)


#: Groups whose values are sent to every task, at most.
FEW_GROUPS = 10_000


def with_group_values(rows: DataFrame, groups: DataFrame, group: str, key: str, how: str = "inner", spread: int = 64) -> DataFrame:
    """``rows`` joined to the one row of ``groups`` that has their ``group``.

    A group may hold a large share of all rows. Its rows are spread over ``spread`` tasks by a hash of ``key``, and
    its values, one row, are copied to each. Up to ``FEW_GROUPS`` groups are sent to all tasks instead, and no row
    moves. ``groups`` is counted first, so it should be a stored table.
    """
    if groups.count() <= FEW_GROUPS:
        return rows.join(F.broadcast(groups), group, how)
    salted = rows.withColumn("spread_over", F.pmod(F.xxhash64(key), F.lit(spread)))
    copies = groups.withColumn("spread_over", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    # Spark takes the copies to be as small as ``groups`` and might gather them all on the driver.
    return salted.join(copies.hint("merge"), [group, "spread_over"], how).drop("spread_over")


def fold(key: str, folds: int):
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``; a NULL key has none."""
    return F.crc32(F.col(key).cast("string")) % folds


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for each byte, and the powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for step in (base, pow(base, -1, 1 << 64)):
        x = np.full(size, step, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x))
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), out[0], out[1]


class SpanHashes:
    """64-bit hashes of any spans of a text, from one running sum; equal bytes have equal hashes."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(18, int(len(text)).bit_length())
        value, power, self.inverse = _powers(size)
        self.total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(value[text] * power[: len(text)], out=self.total[1:])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` up to ``last`` of each span."""
        return mixed((self.total[last] - self.total[first]) * self.inverse[first])

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position on."""
        n = len(self.total) - length
        return mixed((self.total[length:] - self.total[:-length]) * self.inverse[:n])


def word_spans(raw: np.ndarray, starts: np.ndarray, word: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first byte, byte after the last) of every run of ``word`` bytes; none crosses documents."""
    inside = np.concatenate(([False], word[raw], [False]))
    edge = inside[1:] != inside[:-1]
    edge[starts] = inside[starts] | inside[starts + 1]
    # Where the words of two documents touch, one ends and one starts at the same place.
    touching = np.unique(starts[inside[starts] & inside[starts + 1]])
    edges = np.sort(np.concatenate((np.flatnonzero(edge), touching)))
    first = edges[::2]
    return np.searchsorted(starts, first, side="right") - 1, first, edges[1::2]
