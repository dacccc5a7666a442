"""Basket pair counts against a brute-force count, with one hot basket split
over many slices, repeated items and baskets smaller than the support."""

import itertools
import random
from collections import Counter

import pytest

from kontor.plans.reports import basket_pairs


def _items():
    rnd = random.Random(5)
    articles = [f"A{i:03d}" for i in range(40)]
    rows = []
    # One hot basket holding most articles, many small ones, and repeats.
    rows += [("DE", "hot", a) for a in articles]
    for n in range(120):
        land = rnd.choice(["DE", "AT", "CH"])
        for a in rnd.sample(articles, rnd.randint(1, 6)):
            rows.append((land, f"R{n}", a))
    rows += rows[:30]
    return rows


def _brute(rows, min_support):
    baskets = {}
    for land, inv, art in rows:
        baskets.setdefault((land, inv), set()).add(art)
    items = Counter(a for arts in baskets.values() for a in arts)
    pairs = Counter()
    for arts in baskets.values():
        for a, b in itertools.combinations(sorted(arts), 2):
            pairs[(a, b)] += 1
    return {k: v for k, v in pairs.items() if v >= min_support and items[k[0]] >= min_support}


@pytest.mark.parametrize("chunk", [1, 3, 512])
def test_pairs_match_brute_force(spark, chunk):
    rows = _items()
    df = spark.createDataFrame(rows, "land string, RECHNUNG string, ART_NR string").distinct()
    got = {(r.art_a, r.art_b): r.baskets for r in basket_pairs(df, 5, chunk=chunk).collect()}
    assert got == _brute(rows, 5)
