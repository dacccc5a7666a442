import re

from kontor.llm.decontaminate import FINE, LEAST_SCORE, MASKS, leaks
from tests.llm.helpers import documents, odd_documents, prose

ITEMS = [(i, prose(1000 + i, 14 + i)) for i in range(12)] + [(50, None), (51, "too short"), (52, "")]


def by_hand(text, item):
    a, b = (re.findall(r"[^\W_]+", t.lower()) for t in (text or "", item or ""))
    best = 0
    for start in range(-len(b), len(a)):
        here = 0
        for k, w in enumerate(b):
            if 0 <= start + k < len(a):
                here = max(0, here + (1 if a[start + k] == w else -2))
                best = max(best, here)
    return best


def test_leaks_equal_brute_force(spark):
    texts = []
    for i in range(60):
        words = ITEMS[i % 12][1].split()
        for k in range(i % 4):  # up to three substitutions
            words[(5 + 7 * k + i) % len(words)] = "other"
        passage = words[: len(words) - (i % 5)]
        texts.append(" ".join([prose(i, i % 9), *passage, prose(i + 500, 20)]).replace("ka", "KA"))
    texts += [prose(i, 50) for i in range(2000, 2040)]
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaks(documents(spark, texts), bench).collect()}
    want = {(d, i): s for d, t in enumerate(texts) for i, x in ITEMS if (s := by_hand(t, x)) >= 10}
    assert got == want and len(want) > 40


def test_changed_words_at_any_place(spark):
    words = prose(1, 13).split()
    passage = prose(2, 60).split()
    items = [(1, " ".join(words)), (2, " ".join(passage))]
    texts = []
    for offset in range(6):
        before = prose(100 + offset, offset)
        texts += [" ".join([before, *words[:k], "other", *words[k + 1 :]]) for k in (3, 4, 5, 7, 8, 9)]
        for every in (4, 6):
            texts.append(" ".join([before, *("other" if k % every == 3 else w for k, w in enumerate(passage))]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaks(documents(spark, texts), bench).collect()}
    want = {(d, i): s for d, t in enumerate(texts) for i, x in items if (s := by_hand(t, x)) >= 10}
    assert got == want and len(want) == len(texts)


def test_short_items(spark):
    items = [(n, prose(3000 + n, n)) for n in range(1, 12)] + [(20, "今天天气很好。我们去公园。"), (21, "!?")]
    texts = [" ".join([prose(i, i % 4), t, prose(i + 50, 5)]) for i, (_, t) in enumerate(items)]
    texts += [t for _, t in items] + [" ".join([*t.split()[:-1], "other"]) for _, t in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaks(documents(spark, texts), bench).collect()}
    want = {(d, i): s for d, t in enumerate(texts) for i, x in items
            if (s := by_hand(t, x)) >= min(10, len(re.findall(r"[^\W_]+", x))) and s}
    assert got == want and {i for _, i in want} == {*range(1, 12), 20}


def test_no_pattern_of_changed_words_escapes_the_masks():
    """Walks all patterns of equal and other tokens that no mask finds: none reaches the score."""
    masks = [int(m, 2) for m in MASKS]
    todo = [(0, 0)]  # the last tokens as bits, score so far
    known = set(todo)
    while todo:
        last, score = todo.pop()
        for equal in (0, 1):
            bits, points = (last << 1 | equal) & 0xFF, score + (1 if equal else -FINE)
            if points <= 0 or any(bits & m == m for m in masks):
                continue
            assert points < LEAST_SCORE
            if (bits, points) not in known:
                known.add((bits, points))
                todo.append((bits, points))


def test_rows_stand_for_themselves_whatever_their_id(spark):
    item = prose(1, 20)
    rows = [(1, " ".join(item.split()[:12])), (1, "before " + item), (None, item), (None, item), (None, prose(2, 20)), (2, prose(3, 20))]
    want = sorted([(1, None, 12), (1, None, 20), (1, 7, 12), (1, 7, 20), *[(None, None, 20)] * 2, *[(None, 7, 20)] * 2], key=str)
    bench = spark.createDataFrame([(None, item), (7, item), (None, prose(9, 20))], "item_id long, text string")
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        assert sorted(map(tuple, leaks(docs, bench).collect()), key=str) == want


def test_odd_rows(spark):
    bench = spark.createDataFrame(ITEMS + [(60, "lorem ipsum dolor " * 5)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks(odd_documents(spark), bench).collect()] == [(9, 60)]
    assert leaks(documents(spark, []), bench).count() == 0
    assert leaks(odd_documents(spark), bench.limit(0)).count() == 0
