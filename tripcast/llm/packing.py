"""Pack tokenized documents into sequences of a fixed length.

Whole windows of a document fill sequences alone. What is left of each document is packed by its length:

1. enumerate combinations of two or three lengths that fill a window exactly;
2. find how often to use each by non-negative least squares against the histogram of lengths;
3. round these counts down to what the histogram holds;
4. greedily lay the residual pieces end to end, cut where a sequence is full.

The histogram is bounded by the window, so this plan is made on the driver. Documents find their place in it
by their rank among those of equal length; a common length is ranked in ``SALTS`` parts.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcast.catalog.common import stage
from tripcast.llm.frames import read_table

WINDOW = 1024
SALTS = 64
END_ID = 0
TURNS = 300
#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts under a byte-level vocabulary: NAME.tiktoken with its ranks and NAME.json with the rest.

    The fast encoder gives the same ids as the vocabulary's own but fails on very long runs of white space; such a text
    is left to the other.
    """

    def __init__(self, ranks: str):
        with open(ranks, "rb") as f:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.whole = f"{os.path.splitext(ranks)[0]}.json"
        with open(self.whole, encoding="utf-8") as f:
            added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        self.fast = tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=merges, special_tokens=added)
        #: The highest id in use, that of added tokens included.
        self.top = self.fast.max_token_value

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(self.whole)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text; strings of added tokens become these tokens, or ordinary text if not ``special``."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            self.slow.encode_special_tokens = not special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_level_encoder(ranks: str) -> Encoder:
    return Encoder(ranks)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(ranks)
    kind = "<u2" if encoder.top < 1 << 16 else "<u4"
    for batch in batches:
        ids, size = [], []
        for text in batch.column("text"):
            found = encoder.encode(text.as_py() or "")
            ids.append(np.append(found, END_ID).astype(kind).tobytes())
            size.append(len(found) + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "doc_tokens", "ids"]
        )


class Plan(NamedTuple):
    """Where the pieces of each length go, by their rank from 0."""

    bounds: list[np.ndarray]  # per length: first rank of each run of places
    sequence: list[np.ndarray]  # sequence of the run's first place; the next rank takes the next sequence
    offset: list[np.ndarray]
    used: np.ndarray  # per length: ranks that have such places; the rest are laid end to end
    laid: np.ndarray  # per length: tokens laid down before its residual pieces
    sequences: int  # sequences filled by combinations; those laid end to end follow
    total: int


def exact_fillings(window: int) -> np.ndarray:
    """Combinations of two or three lengths with the sum ``window``, as rows; 0 stands for none."""
    a, b = np.meshgrid(np.arange(window // 3 + 1), np.arange(window), indexing="ij")
    c = window - a - b
    ok = (a <= b) & (b <= c) & (b > 0)
    return np.column_stack((a[ok], b[ok], c[ok]))


def repeat_counts(fillings: np.ndarray, histogram: np.ndarray, turns: int = TURNS) -> np.ndarray:
    """Non-negative x with the least squared error of (lengths used by x) against the histogram.

    Multiplicative updates keep x non-negative and never raise the error.
    """
    h = histogram.astype(float)
    h[0] = 0
    real = (fillings > 0).astype(float)
    wanted = (h[fillings] * real).sum(axis=1)
    x = np.where((h[fillings] > 0) | (real == 0), 1.0, 0.0).all(axis=1) * wanted / max(1, len(fillings))
    live = np.flatnonzero(x > 0)
    fillings, real, wanted, y = fillings[live], real[live], wanted[live], x[live]
    for _ in range(turns if len(live) else 0):
        use = np.bincount(fillings.ravel(), (real * y[:, None]).ravel(), minlength=len(h))
        use[0] = 0
        y = y * wanted / np.maximum(use[fillings].sum(axis=1), 1e-12)
    x[live] = y
    return x


def plan_sequences(histogram: np.ndarray, window: int) -> Plan:
    """Places for ``histogram[n]`` pieces of n tokens each, n below ``window``."""
    fillings = exact_fillings(window)
    counts = np.rint(repeat_counts(fillings, histogram)).astype(np.int64)
    left = histogram.copy()
    left[0] = 0
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(window)]
    sequences = 0
    for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].tolist():
        lengths = [n for n in fillings[i].tolist() if n]
        times = min(int(counts[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            at = 0
            for n in lengths:
                runs[n].append((int(histogram[n] - left[n]), sequences, at))
                left[n] -= times
                at += n
            sequences += times
    runs = [r or [(0, 0, 0)] for r in runs]
    tokens = left * np.arange(window)
    cut = [np.array(x, np.int64).T for x in runs]
    return Plan(
        [x[0] for x in cut], [x[1] for x in cut], [x[2] for x in cut], histogram - left,
        np.cumsum(tokens) - tokens, sequences, sequences + -(-int(tokens.sum()) // window),
    )


def place_batches(
    batches: Iterator[pa.RecordBatch], plan: Plan, rank_base: np.ndarray, full_base: np.ndarray, window: int, kind: str
) -> Iterator[pa.RecordBatch]:
    """Cut each document into its pieces. The bases hold, for each length and salt, what comes before it."""
    names = ["row", "start", "length", "sequence_id", "offset", "ids"]
    for batch in batches:
        out: list[tuple] = []
        columns = (batch.column(c).to_pylist() for c in ("doc_tokens", "tail", "salt", "rank", "full"))
        for row, (ids, n, tail, salt, rank, full) in enumerate(zip(batch.column("ids"), *columns, strict=True)):
            ids = np.frombuffer(ids.as_buffer(), kind)
            places = [(i * window, window, plan.total + int(full_base[tail, salt]) + full + i, 0) for i in range(n // window)]
            if tail:
                rank, start = rank + int(rank_base[tail, salt]), n - tail
                if rank < plan.used[tail]:
                    i = int(np.searchsorted(plan.bounds[tail], rank, side="right")) - 1
                    places.append((start, tail, int(plan.sequence[tail][i]) + rank - int(plan.bounds[tail][i]), int(plan.offset[tail][i])))
                else:
                    at = int(plan.laid[tail]) + (rank - int(plan.used[tail])) * tail
                    here = min(tail, window - at % window)
                    places.append((start, here, plan.sequences + at // window, at % window))
                    if here < tail:
                        places.append((start + here, tail - here, plan.sequences + at // window + 1, 0))
            out += [(row, s, m, q, o, ids[s : s + m].astype("<u4").tobytes()) for s, m, q, o in places]
        if out:
            row, *rest, pieces = zip(*out, strict=True)
            of = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("doc_tokens").take(of), *(pa.array(x, pa.int64()) for x in rest), pa.array(pieces, pa.binary())],
                ["doc_id", "doc_tokens", *names[1:]],
            )


def pack_documents(spark: SparkSession, docs: DataFrame, ranks: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of the tokenized documents and their places in sequences of at most ``window`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A document is its text's ids and then id 0; a
    NULL or empty text is that id alone. Returns one row per piece: doc_id, doc_tokens, start (of the piece in
    its document), length, sequence_id, offset (in the sequence) and ids (binary, little-endian 32-bit). Every
    sequence is full but the last one of those laid end to end. ``ranks`` is the rank file of a byte-level
    vocabulary, with its JSON file beside it.
    """
    ranks = ranks or default_ranks()
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", "text").mapInArrow(
        partial(token_batches, ranks=ranks), f"doc_id {kind}, doc_tokens long, ids binary"
    )
    tokens = tokens.withColumns(
        {
            "tail": F.expr(f"int(doc_tokens % {window})"),
            "salt": F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(SALTS)).cast("int"),
        }
    )
    tokens = stage(spark, tokens, "packing", "tokens")
    counts = tokens.groupBy("tail", "salt").agg(F.count("*").alias("n"), F.sum(F.expr(f"doc_tokens div {window}")).alias("full"))
    n, full = np.zeros((window, SALTS), np.int64), np.zeros((window, SALTS), np.int64)
    for r in counts.collect():
        n[r.tail, r.salt], full[r.tail, r.salt] = r.n, r.full
    plan = plan_sequences(n.sum(axis=1), window)
    by_length = Window.partitionBy("tail", "salt").orderBy("doc_id")
    before = by_length.rowsBetween(Window.unboundedPreceding, -1)
    ranked = tokens.withColumns(
        {
            "rank": F.row_number().over(by_length) - 1,
            "full": F.coalesce(F.sum(F.expr(f"doc_tokens div {window}")).over(before), F.lit(0)),
        }
    )
    place = partial(
        place_batches,
        plan=plan,
        rank_base=np.cumsum(n, axis=1) - n,
        full_base=(np.cumsum(full) - full.ravel()).reshape(full.shape),
        window=window,
        kind="<u2" if byte_level_encoder(ranks).top < 1 << 16 else "<u4",
    )
    return ranked.mapInArrow(
        place, f"doc_id {kind}, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
