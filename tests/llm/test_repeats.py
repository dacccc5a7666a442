"""Repeated passages, by bytes and by words, against brute force."""

import hashlib
import random

import numpy as np
import pyarrow.compute as pc
import pytest

from kontor.llm import phrases, repeats, suffixes
from kontor.llm.phrases import remove_repeated_phrases
from kontor.llm.suffixes import long_prefixes, remove_repeated_bytes, suffix_array
from tests.llm.helpers import documents, odd_documents, prose


def made_up_texts():
    """Copies, near copies, shared passages, and repeats inside a text."""
    r = random.Random(5)
    shared = [prose(900 + i, 40) for i in range(4)]
    texts = []
    for i in range(150):
        kind, words = i % 6, prose(i, 70).split()
        if kind == 1 and texts:
            words = r.choice(texts).split()
        elif kind == 2 and texts:
            words = r.choice(texts).split()
            for _ in range(3):
                words[r.randrange(len(words))] = f"new{i}"
        elif kind == 3:
            passage = shared[i % 4].split()
            at = r.randrange(60)
            words[at:at] = passage[r.randrange(12) : 40 - r.randrange(12)]
        elif kind == 4:
            words[30:30] = words[3:25] + ["é", *words[3:25]]
        texts.append(" ".join(words))
    return [*texts, None, "", "The The " * 60, "The The " * 45, "x" * 321, "ß" * 99, "  a\tb  " * 30]


def removed_bytes(texts, window):
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - window + 1):
            piece = data[s : s + window]
            if piece in seen:
                gone[s : s + window] = True
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def removed_words(texts, window):
    seen, out = set(), []
    for t in texts:
        words = (t or "").encode().split()
        gone, own = [False] * len(words), set()
        for s in range(len(words) - window + 1):
            piece = tuple(words[s : s + window])
            if piece in seen:
                gone[s : s + window] = [True] * window
            own.add(piece)
        seen |= own
        out.append((len(words), sum(gone), hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest()))
    return out


def test_repeated_bytes_equal_brute_force(spark):
    texts = made_up_texts()
    rows = remove_repeated_bytes(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == dict(enumerate(removed_bytes(texts, 100)))


def test_repeated_words_equal_brute_force(spark):
    texts = made_up_texts()
    rows = remove_repeated_phrases(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == dict(enumerate(removed_words(texts, 13)))


@pytest.mark.parametrize("module", [suffixes, phrases])
def test_passage_with_other_text_around_in_every_document(spark, monkeypatch, module):
    """No task compares more than the set amount for one anchor, and results stay."""
    monkeypatch.setattr(repeats, "CROWDED_UNITS", 3000, raising=False)
    locate = module.locate

    def bounded(window, pieces):
        sizes = pieces.append_column("size", pc.binary_length(pieces["piece"])).group_by("anchor").aggregate([("size", "sum")])
        assert max(sizes["size_sum"].to_pylist(), default=0) <= 60_000
        return locate(window, pieces)

    monkeypatch.setattr(module, "locate", bounded)
    passage = prose(7, 40)
    texts = [f"{prose(i, 25)} {passage} {prose(i + 1000, 25)}" for i in range(800)] + made_up_texts()
    if module is suffixes:
        rows = remove_repeated_bytes(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == dict(enumerate(removed_bytes(texts, 100)))
    else:
        rows = remove_repeated_phrases(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == dict(enumerate(removed_words(texts, 13)))


def test_short_stretches_of_one_unit(spark):
    texts = ["x" * 150, "Eran. " * 27]
    for i, size in enumerate(range(101, 182, 2)):
        unit = chr(40 + i) + "lorem"[: i % 6]
        texts.append(f"{prose(i, 20)} {(unit * size)[:size]} {prose(i + 500, i % 20)}")
    rows = remove_repeated_bytes(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == dict(enumerate(removed_bytes(texts, 100)))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_odd_rows(spark, remove):
    rows = remove(odd_documents(spark)).collect()
    assert len(rows) == 12 and sum(r.doc_id is None for r in rows) == 2
    docs = documents(spark, [prose(1, 50)])
    assert {r.n_removed for r in remove(docs.union(docs)).collect()} == {0}
    assert remove(documents(spark, [])).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_suffix_order_and_common_prefixes(letters):
    r = np.random.default_rng(letters)
    for n in (1, 2, 5, 60, 400):
        t = np.append(r.integers(1, letters + 1, n), 0).astype(np.uint16)
        order = suffix_array(t, n + 1)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: t[i:].tolist())
        whole = order[order + 4 <= n]
        same = [i > 0 and (t[a : a + 4] == t[whole[i - 1] : whole[i - 1] + 4]).all() for i, a in enumerate(whole)]
        assert long_prefixes(t, whole, 4).tolist() == same
