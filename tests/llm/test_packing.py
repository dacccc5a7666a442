import os
import random
import zlib
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from kontor.llm import packing
from tests.llm.helpers import documents, odd_documents, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, size):
    model = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces[:-1]]))
        assert sum(r.length for r in pieces) == len(ids) and {r.doc_tokens for r in pieces} == {len(ids)}
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for _, group in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        group = list(group)
        assert [r.offset for r in group] == list(np.cumsum([0] + [r.length for r in group[:-1]]))
        assert sum(r.length for r in group) <= size


def test_round_trip_and_little_padding(spark):
    texts = [prose(i, 20 + i * 31 % 300).replace("7 ", "7. ") + " <|endoftext|> it's DONE!" for i in range(120)]
    rows = packing.pack_documents(documents(spark, texts), VOCABULARY, size=256).collect()
    check(rows, texts, 256)
    used = sum(r.length for r in rows)
    assert used > 0.8 * 256 * len({r.sequence_id for r in rows})


def test_closing_marks_after_any_letter():
    model, words = Tokenizer.from_file(VOCABULARY), packing.WordTokenizer(VOCABULARY)
    texts = [f"{stem}{last}{mark} end" for stem in ("", "a", "\u092a") for mark in ".,"
             for last in ("\u095c", "\u095d", "\u0958", "\u09dc", "\u0a5b", "\u00e9", "\u6f22", "7", "z")]
    for text, ids in zip(texts, words.encode(texts)):
        assert ids.tolist() == [*model.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_odd_rows(spark):
    rows = packing.pack_documents(odd_documents(spark), VOCABULARY, size=128).collect()
    texts = [r.text for r in odd_documents(spark).where("doc_id is not null").orderBy("doc_id").collect()]
    check(rows, texts, 128)
    assert sum(r.doc_id is None for r in rows) >= 2
    assert packing.pack_documents(documents(spark, []), VOCABULARY).count() == 0


def test_cuts_are_the_cheapest():
    r = random.Random(3)
    for _ in range(40):
        at = sorted(r.sample(range(1, 40), 12))
        costs = [r.choice((0, 2, 5)) for _ in at]
        size = max(b - a for a, b in zip([0, *at], at)) + r.randrange(6)

        def cost(cuts):
            return sum(size - b + a for a, b in zip([0, *cuts], cuts)) + sum(costs[at.index(c)] for c in cuts)

        ways = [[at[i] for i in range(12) if m >> i & 1] for m in range(1 << 11, 1 << 12)]
        fitting = [w for w in ways if all(b - a <= size for a, b in zip([0, *w], w))]
        assert cost(packing.choose_cuts(at, costs, size)) == min(map(cost, fitting))


def test_blocks_leave_no_padding():
    docs = [(i, np.full(90, 7, np.uint32)) for i in range(50)]
    rows = list(packing.pack(iter(docs), 64, np.array([269], np.uint32), block=500))
    assert sum(r[2] for r in rows) == 4500 and len({r[5] for r in rows}) <= 75
