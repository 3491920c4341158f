"""The tree of shared conversation starts: which turns a cache or a trainer needs to read only once.

Every turn gets an id of fixed width, so a conversation is one key and a shared start is a shared prefix of keys.
Keys are dealt to tasks by range. Each task builds an adaptive radix tree of its keys; only depths at which whole
turns end make nodes. A start that goes on in the next range is met in several trees: only these few nodes are
added up afterwards, and each task knows how much of its first and last key the neighbours share, so that nothing
is counted twice. Copies of one conversation may be very many; they are dealt over ranges too, by conv_id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.catalog.common import stage
from tripcast.llm.frames import with_group_values
from tripcast.llm.radix_tree import RadixTree, shared_bytes

#: Bytes of a turn id: 12 of a hash of role and text, 4 with the text's length.
WIDTH = 16
#: Bytes of keys in one tree, about.
TREE_BYTES = 4 << 20

NODES = (
    "node binary, parent binary, shard int, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, read long, once long, ends string"
)


def turn_id(role: Column, text: Column) -> Column:
    """32 hexadecimal digits; equal for equal turns only."""
    said = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return F.concat(F.substring(F.sha2(said, 256), 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_keys(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key) with the turn ids of each conversation joined in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("late"), "turn", role.alias("role"), turn_id(role, text).alias("id"))
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("at"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("at"))
    key = F.unhex(F.array_join(F.transform(ordered, lambda x: x["id"]), ""))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(key.alias("key"))


@F.arrow_udf(T.LongType())
def shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whole turns that two keys start with alike; -1 if there is only one key."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([-1 if x is None or y is None else shared_bytes(x, y) // WIDTH for x, y in pairs], pa.int64())


def key_ranges(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """``keys`` in ranges of bounded size (``shard``), with the turns shared with the range before and after."""
    size = keys.agg(F.sum(F.length("key") + 4 * WIDTH)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TREE_BYTES + 1)
    placed = keys.repartitionByRange(ranges, "key", "conv_id").withColumn("shard", F.spark_partition_id())
    placed = stage(spark, placed, "prefixes", "ranges")
    # One row per range.
    edges = placed.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    by_range = Window.orderBy("shard")
    edges = edges.select("shard", "first", "last", F.lag("last").over(by_range).alias("prior"), F.lead("first").over(by_range).alias("next"))
    edges = edges.select("shard", shared_turns("prior", "first").alias("before"), shared_turns("last", "next").alias("after"))
    return placed.join(stage(spark, edges, "prefixes", "edges"), "shard")


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range. Those that other ranges have too carry a ``node``, and their ids instead of a digest."""
    before, after, shard = (table.column(c)[0].as_py() for c in ("before", "after", "shard"))
    rows = sorted(zip(table.column("key").to_pylist(), table.column("conv_id").to_pylist(), strict=True))
    conv = np.array([c for _, c in rows], np.int64)
    new = [i for i in range(len(rows)) if i == 0 or rows[i][0] != rows[i - 1][0]]
    distinct, copies = [rows[i][0] for i in new], np.diff([*new, len(rows)])
    tree = RadixTree()
    for key, times in zip(distinct, copies.tolist(), strict=True):
        tree.insert(key, times)
    depth, parent, first, ends = tree.starts(WIDTH)
    n = len(depth)

    size, least = [1] * n, np.full(n, np.iinfo(np.int64).max)
    ending = np.flatnonzero(ends)
    least[ending] = conv[new]
    least = least.tolist()
    for i, above in zip(range(n - 1, 0, -1), parent[:0:-1].tolist(), strict=True):
        size[above] += size[i]
        least[above] = min(least[above], least[i])
    last = np.arange(n) + size

    def below(x: np.ndarray) -> np.ndarray:
        """Sum over each node and all nodes under it."""
        total = np.concatenate(([0], np.cumsum(x)))
        return total[last] - total[:-1]

    known = (first == 0) & (depth <= before)  # an earlier range has counted these
    goes_on = (last == n) & (depth <= after)
    chars = np.array([int.from_bytes(distinct[k][WIDTH * d - 4 : WIDTH * d]) if d else 0 for k, d in zip(first.tolist(), depth.tolist(), strict=True)])
    members = below(ends)
    shared = known | goes_on
    names: list[bytes | None] = [None] * n
    for spine, key in ((np.flatnonzero(known), distinct[0]), (np.flatnonzero(goes_on), distinct[-1])):
        running = hashlib.sha256()
        for i in spine.tolist():  # from the root down, one turn at a time
            running.update(key[WIDTH * (int(depth[i]) - 1) : WIDTH * int(depth[i])] if depth[i] else b"")
            names[i] = running.digest()
    said = [""] * n
    for i, at, times in zip(ending.tolist(), new, copies.tolist(), strict=True):
        said[i] = ",".join(map(str, conv[at : at + times].tolist()))
    above = parent.tolist()
    columns = {
        "node": names,
        "parent": [names[p] if p >= 0 else None for p in above],
        "shard": np.full(n, shard, np.int32),
        "depth": depth,
        "conv_id": least,
        "parent_conv_id": [least[p] if p >= 0 else None for p in above],
        "n_convs": members,
        "n_children": np.bincount(parent[1:][~known[1:]], minlength=n),
        "n_leaves": below((np.array(size) == 1) & ~goes_on),
        "read": below(members * chars),
        "once": below(np.where(known, 0, chars)),
        "ends": [x if s else hashlib.sha256(x.encode()).hexdigest() for x, s in zip(said, shared.tolist(), strict=True)],
    }
    return pa.table({c: pa.array(x) for c, x in columns.items()}).cast(
        pa.schema([(c, {"node": pa.binary(), "parent": pa.binary(), "shard": pa.int32(), "ends": pa.string()}.get(c, pa.int64())) for c in columns])
    )


def digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts joined by commas; the parts come in order and are not held."""
    node, running = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "digest": [running.hexdigest()]})

    for batch in batches:
        for of, part in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if of == node:
                running.update(b",")
            else:
                if node is not None:
                    yield row()
                node, running = of, hashlib.sha256()
            running.update(part.encode())
    if node is not None:
        yield row()


def prefix_nodes(spark: SparkSession, rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct start of conversations, from the empty one down.

    ``rows`` needs conv_id (a whole number), turn, role and text; other columns are ignored. Turns are ordered by
    turn, NULL first, and those of equal number by role and a hash of the text; repeated rows are turns like any
    other. NULL roles and texts are empty. ``conversations`` may name more conversations by conv_id: those without
    rows have no turns and end at the root. Rows without conv_id belong to no conversation and are left out; without
    any conversation there are no nodes.

    Returns conv_id (the smallest conversation with this start), depth (its turns), parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens (over the subtree: characters of each
    node's last text, times the conversations beyond the first that need not read it again) and ends_sha256 (of the
    ascending, comma-joined ids of conversations that end here). A conversation's ids, 16 bytes a turn, are one value.
    """
    keys = stage(spark, conversation_keys(rows, conversations), "prefixes", "keys")
    nodes = stage(spark, key_ranges(spark, keys).groupBy("shard").applyInArrow(range_nodes, NODES), "prefixes", "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "read", "once")]
    parts = nodes.where("node is not null")
    joined = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    lists = parts.where("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = lists.mapInArrow(digest_lists, "node binary, digest string")
    joined = joined.join(digests, "node", "left").withColumn("ends", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest")
    joined = stage(spark, joined, "prefixes", "joined")
    every = nodes.where("node is null").drop("shard").unionByName(joined, allowMissingColumns=True)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return with_group_values(every, parents, "parent", "conv_id", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("read") - F.col("once")).alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
