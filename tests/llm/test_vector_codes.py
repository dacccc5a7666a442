import hashlib
import math
import random

import numpy as np
import pytest

from kontor.llm.vector_codes import compress_vectors, nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Plain k-means over all entries, in Python's integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(v) for _, v, _ in kept), default=0) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def choose(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(choose(p, c[p])[1], []).append(c[p])
            books[p] = [[sum(column) // len(members[i]) for column in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [(i, [choose(p, c[p]) for p in range(parts)], label) for (i, _, label), c in zip(kept, cut)]
    errors = {}
    for _, chosen, label in found:
        errors[label] = errors.get(label, 0) + sum(e for e, _ in chosen)
    return sorted((i, "".join(f"{k:02x}" for _, k in chosen), sum(e for e, _ in chosen), errors[label], digest) for i, chosen, label in found)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_codes(spark, data_dir).collect())) == brute_force(rows)


def test_nearest_from_any_ball():
    r = np.random.default_rng(5)
    x, entries = r.integers(-6, 7, (3000, 3)), r.integers(-6, 7, (16, 3))
    distance = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    for ball in (np.zeros(3000, np.int64), r.integers(0, 16, 3000), distance.argmin(axis=1)):
        best, error = nearest(x, entries, ball)
        assert (best == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_odd_rows(spark, tmp_path):
    r = random.Random(1)
    rows = [(i, [r.uniform(-1, 1) for _ in range(16)], i % 3 or None, "x", 1) for i in range(60)]
    rows += rows[:20] + [(100, None, 1, "x", 1), (101, [None] * 16, 1, "x", 1), (102, [float("nan")] * 16, 1, "x", 1),
                         (103, [float("-inf")] + [0.0] * 15, 1, "x", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(a.vec_id, a.embedding, a.label) for a in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_codes(spark, str(tmp_path)).collect())) == brute_force(stored)


def test_few_short_and_no_vectors(spark):
    rows = [(None, [1.0, 2.0], None, "x", 1), (2, [], 7, "x", 1), (1, [0.5] * 9, 7, "x", 1), (3, [3e38] * 9, 7, "x", 1)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 4, 2) and sorted(r.error for r in coded.collect()) == [0, 0, 0, 0]
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    coded, _ = compress_vectors(spark.createDataFrame([(1, [], 7, "x", 1)], SCHEMA))
    assert [(r.code, r.error) for r in coded.collect()] == [(bytes(8), 0)]
