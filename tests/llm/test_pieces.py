import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor

from kontor.llm.pieces import PieceEncoder, document_pieces, encode_pieces
from tests.llm.helpers import documents, odd_documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_same_pieces_as_the_library(library):
    own = PieceEncoder(MODEL)
    texts = ["", " ", "▁", "▁▁x", "x" * 3000, " " * 2000, "abab" * 900, "a\x00b", "<s> </s><unk><0x0A>", "tab\tline\r\n",
             "漢字 🎉 é ﻿", "don't  stop now ", *(prose(seed, 300) for seed in range(5))]
    for text, (ids, agrees) in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text) and agrees


def test_a_full_memory_changes_nothing(monkeypatch, library):
    monkeypatch.setattr("kontor.llm.pieces.MOST_CHARACTERS", 50)
    own = PieceEncoder(MODEL)
    for seed in range(5):
        [(ids, _)] = own.encode([prose(seed, 40)])
        assert ids.tolist() == library.encode(prose(seed, 40))


def test_differences_from_the_library_show(monkeypatch):
    monkeypatch.setattr(PieceEncoder, "merged", lambda self, word: list(word))
    own = PieceEncoder(MODEL)
    assert [agrees for _, agrees in own.encode(["with words", "Ъ", ""])] == [False, True, True]


def test_every_row_comes_back(spark, library):
    docs = odd_documents(spark)
    want = sorted((r.doc_id or -1, library.encode(r.text or ""), r.text or "") for r in docs.collect())
    found = encode_pieces(docs, MODEL).collect()
    assert sorted((r.doc_id or -1, r.ids, r.decoded) for r in found) == want
    assert all(r.agrees for r in found)
    assert encode_pieces(documents(spark, []), MODEL).count() == 0


def test_digests_of_stored_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = document_pieces(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.agrees
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
