"""Vector codes against plain k-means on whole numbers. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.llm import vector_codes as vc


def slow_codes(rows):
    kept = [(i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    whole = [[math.floor(4096 * float(np.float32(x))) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // 8
    order = sorted(range(len(kept)), key=lambda i: kept[i][0])
    codes, errors, books = [[] for _ in kept], [0] * len(kept), []
    for part in range(8):
        cut = [v[part * width : (part + 1) * width] for v in whole]
        book = [cut[i] for i in order[:16]]

        def best(v, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), i) for i, e in enumerate(book))

        for _ in range(6):
            mine = [best(v)[1] for v in cut]
            for e in range(len(book)):
                members = [v for v, m in zip(cut, mine, strict=True) if m == e]
                if members:
                    book[e] = [sum(x) // len(members) for x in zip(*members, strict=True)]
        for i, v in enumerate(cut):
            error, entry = best(v)
            codes[i].append(f"{entry:02x}")
            errors[i] += error
        books += [x for e in book for x in e]
    by_label = {}
    for (_, _, label), e in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(i, "".join(c), e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors, strict=True)]


def test_codes_equal_plain_search(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 16))
    rows = [(int(i), (centres[i % 9] + rng.normal(scale=0.2, size=16)).tolist(), [None, 0, 1][i % 3]) for i in rng.permutation(400)]
    rows += [(1000 + i, [0.25] * 16, 7) for i in range(30)]
    rows += [(-5, None, 1), (-4, [None] * 16, 1), (-3, [float("nan")] * 16, 1), (-2, [float("inf")] * 16, 1), (-1, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    out = vc.vector_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, out)) == sorted(slow_codes(rows))


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0] * 9, 0), (1, [1.0] * 9, 0), (2, [1e30] * 9, 0), (3, [1.0], 0)], "vec_id long, embedding array<float>, label int")
    codes, books = vc.compress_vectors(spark, rows)
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert [b.shape for b in books] == [(3, 1)] * 7 + [(3, 2)]
    assert vc.compress_vectors(spark, rows.limit(0)).codes.count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-4, 4)] * 2), min_size=1, max_size=20), st.lists(st.tuples(*[st.integers(-6, 6)] * 2), min_size=1))
def test_search_finds_the_nearest_entry(entries, vectors):
    """Small numbers, so that ties and repeated entries occur."""
    entries, vectors = np.array(entries), np.array(vectors)
    far = ((vectors[:, None] - entries) ** 2).sum(axis=2)
    found, error = vc.nearest(vectors, vc.Codebook.of(entries))
    assert found.tolist() == far.argmin(axis=1).tolist() and error.tolist() == far.min(axis=1).tolist()
