import re

import xxhash

from kontor.llm import simhash
from tests.llm.helpers import documents, odd_documents, prose


def by_hand(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(fps, distance):
    root = {i: i for i in fps}
    for _ in fps:
        for i, a in fps.items():
            root[i] = min(root[j] for j, b in fps.items() if (a ^ b).bit_count() <= distance)
    return root


def test_components_equal_brute_force(spark):
    texts = [prose(i, 60) for i in range(40)]
    for i in range(40, 160):  # copies with one to three changed words
        words = texts[i % 7].split()
        for k in range(1 + i % 3):
            words[(i * 13 + k * 7) % len(words)] = f"changed{i}"
        texts.append(" ".join(words))
    texts += ["", None, "One Two", "one\ttwo", "ÄÖ a b c d"]
    fps = {i: by_hand(t) for i, t in enumerate(texts)}
    for distance, segments in ((4, 3), (9, 4)):
        got = simhash.near_duplicates(documents(spark, texts), distance=distance, segments=segments).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == fps
        assert {r.doc_id: r.component_id for r in got} == groups_by_hand(fps, distance)


def test_missing_and_repeated_ids_link_nothing(spark):
    texts = [prose(1, 60), prose(2, 60)]
    rows = [(1, texts[0]), (2, texts[1]), (None, texts[0] + " end"), (None, texts[1] + " end"),
            (3, prose(3, 60)), (3, prose(4, 60)), (5, prose(3, 60) + " end"), (6, prose(4, 60) + " end")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), distance=12, segments=4).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id in (1, 2)} == {1: 1, 2: 2}
    fps = [by_hand(t) for _, t in rows]
    for r in got:
        root = {int(r.fingerprint, 16)}
        while more := {b for b in fps if any((a ^ b).bit_count() <= 12 for a in root)} - root:
            root |= more
        assert r.component_id == min((i for (i, _), f in zip(rows, fps) if f in root and i is not None), default=None)


def test_odd_rows(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 12 and found[0] == found[1] == found[2] == 0 and found[6] == 4 and found[None] is None
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
