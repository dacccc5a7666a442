"""Ordered operators against plain Python, with a hot group split over many
ranges, null group keys and range bounds falling inside groups."""

import random

import pytest

from kontor.operators.sequence import number_rows, with_previous


def _rows():
    rnd = random.Random(11)
    rows = []
    # One hot group holding most rows, a few small ones, and a null group.
    for i in range(600):
        rows.append(("hot", i * 3 + rnd.randint(0, 2), i))
    for g in ("a", "b", "c"):
        for i in range(rnd.randint(1, 15)):
            rows.append((g, i, 1000 + i))
    for i in range(5):
        rows.append((None, i, 2000 + i))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("ranges", [1, 7, 31])
def test_with_previous_matches_sorted_walk(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = {(r.g, r.o, r.v): r.prev_v for r in with_previous(df, ["g"], ["o", "v"], ["v"], ranges=ranges).collect()}
    want = {}
    ordered = sorted(rows, key=lambda r: ((r[0] is not None, r[0]), r[1], r[2]))
    for i, r in enumerate(ordered):
        prev = ordered[i - 1] if i else None
        want[r] = prev[2] if prev is not None and prev[0] == r[0] else None
    assert got == want


@pytest.mark.parametrize("tasks", [1, 7])
def test_number_rows_is_dense_per_group(spark, tasks):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint").repartition(tasks)
    got = number_rows(df, "g", name="n", start=2).collect()
    assert sorted((r.o, r.v, str(r.g)) for r in got) == sorted((o, v, str(g)) for g, o, v in rows)
    for group in {g for g, _, _ in rows}:
        numbers = sorted(r.n for r in got if r.g == group)
        assert numbers == list(range(2, len(numbers) + 2))
