import hashlib
import re
from collections import Counter

from kontor.llm import content_sort
from tests.llm.helpers import documents, odd_documents


def by_hand(rows):
    text = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    sizes = Counter(text.values())
    first = {t: min(i for i in text if text[i] == t) for t in sizes}
    return {(i, first[t], sizes[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in text.items()}


def test_groups_equal_brute_force_with_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(content_sort, "HOT_ROWS", 20)
    texts = ["the  hot\ttext", "the hot text"] * 40 + [f"text {i // 2}" for i in range(50)] + [None, "", " ", "\n"]
    got = content_sort.content_groups(documents(spark, texts), slices=5).collect()
    assert {tuple(r) for r in got} == by_hand(list(enumerate(texts))) and len(got) == len(texts)


def test_odd_rows(spark):
    rows = content_sort.content_groups(odd_documents(spark)).collect()
    assert len(rows) == 12
    same = [r for r in rows if r.group_size == 3]
    assert {r.doc_id for r in same} == {4, 5, 6} and {r.keep_id for r in same} == {4}
    assert [r.keep_id for r in rows if r.doc_id is None] == [None, None]
    assert content_sort.content_groups(documents(spark, [])).count() == 0
