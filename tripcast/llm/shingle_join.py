"""Documents whose sets of word shingles are nearly equal: an exact similarity join by signature trees.

Comparing all trees with each other would take the square of the documents, so the top of the hierarchy is dealt by
keys. Two similar sets differ in few shingles. Cut by hash into somewhat more parts than that, they agree on whole
parts, and a part is a key under which both are found. Sets that share no part with any other are done.

The others are joined in two turns. First every set goes to one of its keys, where a signature tree picks the pairs
that are checked on the shingles themselves; this settles most groups, also very large ones. Then the keys that still
hold sets from different groups are searched by signature trees alone, and the few pairs left are checked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.catalog.common import stage
from tripcast.llm.frames import SPACES, SpanHashes, components, mixed, read_table, text_runs, with_group_values, word_spans
from tripcast.llm.signature_tree import SignatureTree, bitmap, stacked

SHINGLE_WORDS = 4
#: Shingles in common, in percent of those in either.
PERCENT = 85
#: Sets in one signature tree, at most.
CROWD = 256
#: Places of the bitmap by which texts are chosen.
MARKS = 1 << 22
#: Pairs of two groups that are tried at one key before all of them are.
TRIES = 16
#: Parts of a set that its rows at other parts know, to tell where a pair has met before.
KNOWN = 16


def shingle_sets(raw: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text with fewer words has one of them all."""
    upper = (raw >= 0x41) & (raw <= 0x5A)
    doc, first, last = word_spans(raw, starts, ~SPACES)
    word = SpanHashes(raw + upper * np.uint8(32))(first, last)
    ends = np.cumsum(np.bincount(doc, minlength=len(starts) - 1))
    for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        n = min(words, end - begin)
        total = np.full(end - begin - n + 1 if n else 0, n, np.uint64)
        for i in range(n):
            total = mixed(total + word[begin + i : begin + i + len(total)])
        yield np.unique(total)


def set_hash(tokens: np.ndarray) -> int:
    """One number for a whole set; 0 only for the empty one."""
    return int(mixed(mixed(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0]) or 1 if len(tokens) else 0


@lru_cache(maxsize=4)
def size_levels(percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, largest size, parts) of successive levels.

    If the smaller of two similar sets has ``a`` tokens, they differ in at most ``(100 - percent) / percent * a``.
    With more parts than that, some are equal. A few more still make sure that one of these is not empty in both,
    unless the sets have many empty parts. Smaller sets than those of the first level must be equal to be similar.
    """
    out, least = [], -(-percent // (100 - percent))
    while least < 1 << 40:
        most = least + least // 2
        differ = (100 - percent) * most // percent
        out.append((least, most, differ + 2 + differ // 16))
        least = most + 1
    return out


def part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts, at its own level of size and at those where its smaller partners are."""
    levels, n, out = size_levels(percent), len(tokens), [np.zeros(0, np.uint64)]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(tokens))))
    for level, (least, most, parts) in enumerate(levels):
        if least > n:
            break
        if most * 100 < percent * n:
            continue
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cut = np.concatenate(([0], np.searchsorted(tokens, edges), [n]))
        name = mixed(np.arange(parts, dtype=np.uint64) + np.uint64((level + 1) << 40))
        filled = cut[1:] > cut[:-1]
        if np.count_nonzero(~filled) > (100 - percent) * most // percent // 16 + 1:
            filled[:] = True
        out.append(mixed(total[cut[1:]] - total[cut[:-1]] + name)[filled])
    return np.concatenate(out)


def part_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, hash and part keys of every row's set."""
    for batch in batches:
        sizes, prints, keys = [], [], []
        for _, _, raw, starts in text_runs(batch.column("text")):
            for tokens in shingle_sets(raw, starts, words):
                sizes.append(len(tokens))
                prints.append(set_hash(tokens))
                keys.append(part_keys(tokens, percent).view(np.int64))
        offsets = np.cumsum([0, *map(len, keys)])
        listed = pa.LargeListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *keys])).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), listed], ["doc_id", "n", "print", "parts"])


def shared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose part occurs more than once; rows come sorted by part and only the last one is held."""
    held = None
    for batch in batches:
        part, own = (batch.column(c).to_numpy() for c in ("part", "print"))
        if held is not None:
            part, own = np.concatenate(([held[0]], part)), np.concatenate(([held[1]], own))
        same = np.concatenate(([held is not None and held[2]], part[1:] == part[:-1]))
        if not len(part):
            continue
        keep = same | np.concatenate((same[1:], [False]))
        # Whether the last row has a partner may show only in the next batch.
        yield pa.RecordBatch.from_pydict({"part": part[:-1][keep[:-1]], "print": own[:-1][keep[:-1]]})
        held = part[-1], own[-1], bool(same[-1])
    if held is not None and held[2]:
        yield pa.RecordBatch.from_pydict({"part": [held[0]], "print": [held[1]]})


def marks(wanted: DataFrame) -> np.ndarray:
    """A flag for each of ``MARKS`` values of column ``mark``, gathered as bitmaps."""
    bits = wanted.groupBy(F.bitmap_bucket_number("mark").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    out = np.zeros(MARKS + (1 << 15), bool)
    for r in bits.collect():
        flags = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
        first = (r.n - 1) * len(flags) + 1
        out[first : first + len(flags)] = flags[: len(out) - first]
    return out


def token_batches(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hash, size, bitmap and tokens of the set of every row whose ``mark`` is wanted."""
    for batch in batches:
        batch = batch.filter(pa.array(wanted[batch.column("mark").to_numpy()]))
        for _, _, raw, starts in text_runs(batch.column("text")):
            rows = [(set_hash(t), len(t), bitmap(t).tobytes(), t.tobytes()) for t in shingle_sets(raw, starts, words)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["print", "n", "bits", "tokens"])


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, which may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = np.column_stack([batch.column(k).to_numpy() for k in keys])
        if held and [held[-1].column(k)[-1].as_py() for k in keys] != now[0].tolist():
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero((now[1:] != now[:-1]).any(axis=1)) + 1).tolist(), len(now)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(now):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays without repeats."""
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = overlap(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def tree_of(group: pa.Table, labels: np.ndarray) -> SignatureTree:
    bits = [np.frombuffer(x.as_buffer(), "<u8") for x in group.column("bits")]
    return SignatureTree(stacked(bits), group.column("n").to_numpy(), labels)


def link_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each group, enough to join all its similar sets: pairs already joined are not checked."""
    for group in groups_of(batches, ["part", "chunk"]):
        prints, found = group.column("print").to_numpy(), []
        tokens = [np.frombuffer(t.as_buffer(), "<u8") for t in group.column("tokens")]
        joined = np.arange(group.num_rows)
        for a, b in tree_of(group, np.zeros(group.num_rows, np.int64)).pairs(percent):
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if joined[i] != joined[j] and similar(tokens[i], tokens[j], percent):
                    joined[joined == joined[j]] = joined[i]
                    found.append((prints[i], prints[j]))
        if found:
            a, b = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def earlier_parts(group: pa.Table) -> np.ndarray:
    """For each row of one part, the smaller parts that it has in common with some other row, as bits."""
    parts = group.column("parts").combine_chunks()
    row = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    value = parts.flatten().to_numpy()
    before = value < group.column("part")[0].as_py()
    _, place, rows = np.unique(value[before], return_inverse=True, return_counts=True)
    common = rows[place] > 1
    place = (np.cumsum(rows > 1) - 1)[place[common]]
    bits = np.zeros((len(parts), -(-int((rows > 1).sum()) // 64) * 8), np.uint8)
    np.bitwise_or.at(bits, (row[before][common], place >> 3), np.uint8(1) << (place & 7).astype(np.uint8))
    return bits.view("<u8")


def pair_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c).cast(pa.int64()) for c in columns], ["a", "b", "open"])


def candidate_batches(batches: Iterator[pa.RecordBatch], percent: int, tries: int | None) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with different roots that the signature tree cannot tell apart, ``tries`` of two roots at a part.

    Two sets often meet at many parts. Their pair is left out where they are known to share a smaller one. A part
    with more pairs than were tried is named in ``open``.
    """
    for group in groups_of(batches, ["part", "x", "y"]):
        prints, roots = (group.column(c).to_numpy() for c in ("print", "root"))
        earlier = earlier_parts(group)
        tried: Counter[tuple[int, int]] = Counter()
        for a, b in tree_of(group, roots).pairs(percent):
            first = ~(earlier[a] & earlier[b]).any(axis=1)
            a, b = a[first], b[first]
            found = len(a)
            if tries:
                keep = []
                for i, pair in enumerate(zip(*np.sort([roots[a], roots[b]], axis=0).tolist(), strict=True)):
                    tried[pair] += 1
                    if tried[pair] <= tries:
                        keep.append(i)
                a, b = a[keep], b[keep]
            if len(a):
                yield pair_batch(np.minimum(prints[a], prints[b]), np.maximum(prints[a], prints[b]), pa.nulls(len(a)))
            if len(a) < found:
                yield pair_batch(pa.nulls(1), pa.nulls(1), group.column("part")[:1].combine_chunks())


def distinct_groups(spark: SparkSession, shared: DataFrame) -> DataFrame:
    """(part, print, size) with one part only for each group of sets: the same sets often share several."""
    members = F.struct(F.count("*").alias("n"), F.min("print"), F.max("print"), F.bit_xor(F.xxhash64("print")))
    groups = shared.groupBy("part").agg(members.alias("members")).groupBy("members").agg(F.min("part").alias("part"))
    groups = stage(spark, groups.select("part", F.col("members.n").alias("size")), "shingle_join", "distinct")
    return with_group_values(shared, groups, "part", "print")


def one_key_each(spark: SparkSession, shared: DataFrame) -> DataFrame:
    """(part, chunk, print): every set at that of its shared parts which most sets have.

    A part chosen by more than ``CROWD`` sets is dealt into chunks. Two of its sets go to all chunks, so that groups
    of near copies still meet.
    """
    chosen = stage(spark, shared.groupBy("print").agg(F.max_by("part", F.struct("size", "part")).alias("part")), "shingle_join", "chosen")
    crowds = chosen.groupBy("part").agg(F.count("*").alias("n"), F.min("print").alias("one"), F.max("print").alias("other"))
    crowds = stage(spark, crowds.where(F.col("n") > CROWD).withColumn("chunks", F.expr(f"n div {CROWD} + 1")), "shingle_join", "crowds")
    dealt = with_group_values(chosen, crowds.select("part", "chunks"), "part", "print", "left")
    dealt = dealt.select("part", F.coalesce(F.expr("pmod(xxhash64(print), chunks)"), F.lit(0)).cast("long").alias("chunk"), "print")
    common = crowds.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), F.array("one", "other").alias("print"))
    return dealt.union(common.select("part", "chunk", F.explode("print"))).distinct()


def unsettled(spark: SparkSession, shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(part, x, y, print, root, parts): the parts with sets of different groups, in blocks that each fit one tree.

    Only sets of different groups need to meet. The largest group of a part is dealt into chunks, and each chunk
    meets every chunk of the other sets; these also meet one another. ``parts`` are a set's ``KNOWN`` smallest parts
    among those left.
    """
    rooted = shared.drop("size").join(roots.select(F.col("node").alias("print"), "root"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    sizes = rooted.groupBy("part", "root").agg(F.count("*").alias("n")).groupBy("part")
    sizes = sizes.agg(F.count("*").alias("groups"), F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
    sizes = sizes.where("groups > 1").select("part", "main", F.expr(f"(most - 1) div {CROWD} + 1").alias("p"), F.expr(f"(all - most - 1) div {CROWD} + 1").alias("q"))
    sizes = stage(spark, sizes, "shingle_join", "sizes")
    rows = with_group_values(rooted, sizes, "part", "print").groupBy("print").agg(F.first("root").alias("root"), F.array_sort(F.collect_list(F.struct("part", "main", "p", "q"))).alias("at"))
    rows = rows.select("print", "root", F.slice("at.part", 1, KNOWN).alias("parts"), F.inline("at"))
    rows = rows.withColumn("own", F.expr("pmod(xxhash64(print), if(root = main, p, q))"))
    blocks = F.expr(
        "if(root = main, transform(sequence(0, q - 1), i -> struct(own as x, i as y)),"
        " concat(transform(sequence(0, p - 1), i -> struct(i as x, own as y)),"
        " transform(filter(sequence(0, q - 1), i -> i <> own), i -> struct(p + least(i, own) as x, greatest(i, own) as y))))"
    )
    return rows.select("part", "print", "root", "parts", F.explode(blocks).alias("block")).select("part", "block.x", "block.y", "print", "root", "parts")


def checked_links(spark: SparkSession, left: DataFrame, tokens: DataFrame, percent: int, tries: int | None) -> tuple[DataFrame, DataFrame]:
    """Links between the groups in ``left``: pairs that its signature trees leave, checked on the shingles.

    Also returns the parts where not all pairs were tried.
    """

    @F.arrow_udf(T.BooleanType())
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        sides = (([np.frombuffer(t.as_buffer(), "<u8") for t in x]) for x in (a, b))
        return pa.array([similar(x, y, percent) for x, y in zip(*sides, strict=True)], pa.bool_())

    blocks = left.join(tokens.drop("tokens"), "print").repartition("part", "x", "y").sortWithinPartitions("part", "x", "y")
    pairs = blocks.mapInArrow(partial(candidate_batches, percent=percent, tries=tries), "a long, b long, open long").distinct()
    pairs = stage(spark, pairs, "shingle_join", "pairs")
    # Few sets are in a pair: the others stay where they are.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    tokens = tokens.join(paired, "print", "left_semi")
    one, other = (tokens.select(F.col("print").alias(c), F.col("tokens").alias(f"{c}_tokens")) for c in "ab")
    checked = pairs.where("open is null").join(one, "a").join(other, "b").where(alike("a_tokens", "b_tokens"))
    return stage(spark, checked.select("a", "b"), "shingle_join", "checked"), pairs.where("open is not null").select(F.col("open").alias("part"))


def similar_groups(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with the size of its shingle set and its group of similar documents.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored. Words are what ASCII white space
    separates, A-Z in lower case. Two documents are linked if at least ``percent`` of the distinct shingles in either
    are in both. Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included). A text with fewer than ``words`` words has one shingle, its whole sequence. Texts
    that are NULL or without words are linked to nothing, not even to their own copies. A row without doc_id takes
    part; its group is named by the others, or NULL if none has an id. Shingles and sets are told apart by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sized = texts.mapInArrow(partial(part_batches, words=words, percent=percent), f"doc_id {kind}, n long, print long, parts array<long>")
    sized = stage(spark, sized, "shingle_join", "sized")
    sets = stage(spark, sized.groupBy("print").agg(F.min("doc_id").alias("first")), "shingle_join", "sets")
    parts = sized.where("n > 0").select("print", "parts").dropDuplicates(["print"]).select(F.explode("parts").alias("part"), "print")
    shared = parts.repartition("part").sortWithinPartitions("part").mapInArrow(shared_batches, "part long, print long")
    shared = distinct_groups(spark, stage(spark, shared, "shingle_join", "shared"))
    shared = stage(spark, shared, "shingle_join", "groups")

    met = shared.select("print").distinct()
    # Texts are chosen by a bitmap of fixed size, so that none is shuffled; a few more than needed come along.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    wanted = marks(sets.join(met, "print").select(F.col("first").alias("doc_id")).select(mark.alias("mark")))
    tokens = texts.select("text", mark.alias("mark")).mapInArrow(
        partial(token_batches, words=words, wanted=wanted), "print long, n long, bits binary, tokens binary"
    )
    tokens = stage(spark, tokens.dropDuplicates(["print"]), "shingle_join", "tokens")

    keyed = one_key_each(spark, shared).join(tokens, "print").repartition("part", "chunk").sortWithinPartitions("part", "chunk")
    links = stage(spark, keyed.mapInArrow(partial(link_batches, percent=percent), "a long, b long"), "shingle_join", "links")
    roots = components(spark, links, "shingle_join")
    # Groups that belong together mostly show it in a few tries, which spares comparing all their members.
    for tries in (TRIES, None):
        found, untried = checked_links(spark, unsettled(spark, shared, roots), tokens, percent, tries)
        if not found.isEmpty():
            # The groups so far stand for all links found before.
            roots = components(spark, roots.toDF("a", "b").union(found), "shingle_join")
        if untried.isEmpty():
            break
        shared = with_group_values(shared, untried, "part", "print")

    rooted = sets.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return with_group_values(sized.drop("parts"), stage(spark, named, "shingle_join", "named"), "print", "doc_id").select(
        "doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id")
    )


def document_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of similar documents of every document."""
    return similar_groups(spark, read_table(spark, tables_dir, "documents"))
