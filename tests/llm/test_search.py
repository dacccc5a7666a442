import math
import random
import re
from collections import Counter

from kontor.llm.search import benchmark_search, rank_documents
from tests.llm.helpers import documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, most=10):
    """Every document scored for every item."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 25 + 75 * sum(c.values()) * n // length if c else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score:
                scored.append((-score, d is None, d))
        found += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:most], 1)]
    return sorted(found, key=str)


def ranked(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_equals_brute_force_with_common_words_and_ties(spark):
    r = random.Random(3)
    common = [prose(i, 30, vocabulary=5).split() for i in range(40)]
    texts = [" ".join(r.choice(common[i % 7]) for _ in range(r.randrange(1, 60))) for i in range(900)]
    texts += texts[:200]
    items = [(i, " ".join(r.choice(common[r.randrange(7)]) for _ in range(12))) for i in range(25)]
    docs = documents(spark, texts).repartition(5)
    got = ranked(rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert got == brute_force(list(enumerate(texts)), items)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = [(1, "same WORDS, here: ÜMLAUT ümlaut"), (2, None), (3, ""), (None, "id no"), (1, "lorem"), (5, "é é 漢字"), (5, "é é 漢字")]
    got = ranked(rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], items[:-1])
    none = spark.createDataFrame([], "item_id long, text string")
    assert ranked(rank_documents(docs, none)) == [] == ranked(rank_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")))


def test_several_passes_give_the_same(spark, monkeypatch, small_dir):
    once = ranked(benchmark_search(spark, small_dir))
    monkeypatch.setattr("kontor.llm.search.PASS_BYTES", 2000)
    assert ranked(benchmark_search(spark, small_dir)) == once
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert once == brute_force(docs, items)
