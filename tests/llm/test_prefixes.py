"""The tree of conversation starts against a brute-force version. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.llm import prefixes
from tripcast.llm.radix_tree import RadixTree


def slow_nodes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    out = []
    for node, convs in members.items():
        under = [x for x in members if x[: len(node)] == node]
        kids = {x for x in under if len(x) == len(node) + 1}
        leaves = [x for x in under if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in under)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in under if x)
        text = ",".join(map(str, ends[node]))
        above = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), above, len(convs), len(kids), len(leaves), saved, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations(seed):
    rng = random.Random(seed)
    turns = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", ""), ("user", "é😀"), ("usera", "")]
    out = {}
    for conv in rng.sample(range(-50, 1000), 120):
        start = out[rng.choice(list(out))] if out and rng.random() < 0.7 else ()
        out[conv] = start[: rng.randrange(8)] + tuple(rng.choices(turns, k=rng.choice([0, 0, 1, 3, 9])))
    return out | {c: out[min(out)] for c in range(2000, 2040)}


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_brute_force(spark, seed):
    conversations = made_up_conversations(seed)
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = prefixes.prefix_nodes(spark, table, named)
    assert sorted(map(tuple, out.collect()), key=str) == slow_nodes(conversations)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(7, 1, "user", "x"), (7, 1, "user", "x")], "conv_id long, turn int, role string, text string")
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in prefixes.prefix_nodes(spark, rows).collect()) == [(0, 1, 0), (1, 1, 0), (2, 1, 0)]
    assert prefixes.prefix_nodes(spark, rows.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), max_size=5), max_size=400))
def test_tree_holds_every_start_once(keys):
    """Numbers of two bytes, so that nodes of all layouts and branches inside a number occur."""
    tree, data = RadixTree(), [b"".join(n.to_bytes(2) for n in key) for key in keys]
    for key in data:
        tree.insert(key)
    found = tree.starts(2)
    ranked = sorted(set(data))
    starts = [ranked[k][: 2 * d] if d else b"" for k, d in zip(found.key.tolist(), found.depth.tolist(), strict=True)]
    assert starts == sorted({key[:n] for key in data for n in range(0, len(key) + 1, 2)} | {b""})
    assert found.ends.tolist() == [data.count(s) for s in starts]
    assert all(starts[p] == s[:-2] for p, s in zip(found.parent[1:].tolist(), starts[1:], strict=True))


def test_nodes_grow_to_every_layout():
    tree = RadixTree()
    for n in range(300):
        tree.insert(n.to_bytes(2) + b"\x01\x02")
    assert tree.root.room == 4 and [kid.room for _, kid in tree.root.children()] == [256, 48]
