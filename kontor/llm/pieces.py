"""Texts as ids of a SentencePiece vocabulary of the merge type, and back.

Encoding starts from single characters. An agenda holds every pair of adjacent
symbols that the vocabulary knows as one piece, best score first and leftmost
first among equals; the best pair becomes one symbol and offers itself to its new
neighbours, until no pair is left. Characters outside the vocabulary become their
UTF-8 bytes. No piece joins two words, or letters and marks, so these are encoded on
their own and remembered. Whatever a batch of texts brings that is new is held
against the sentencepiece library, which also decodes the ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.repeats import small_parts
from kontor.session import ship_package

BLANK = "▁"  # stands for a space inside pieces
# Latin letters and ASCII marks never share a piece; other characters may join either. A word is any
# blanks with the letters or the marks after them, or with all up to the next blank where others follow.
LETTERS, MARKS = r"A-Za-zÀ-ɏ", r"\x00-\x40\x5b-\x60\x7b-\x7f"
WORDS = re.compile(f"{BLANK}*+(?:[{LETTERS}]++(?![^{BLANK}{MARKS}])|[{MARKS}]++(?![^{BLANK}{LETTERS}])|[^{BLANK}]++)|{BLANK}++")
JOINS_WORDS = re.compile(f"[^{BLANK}]{BLANK}|[{LETTERS}][{MARKS}]|[{MARKS}][{LETTERS}]|\n")
# Characters of words remembered per worker; bounds memory only.
MOST_CHARACTERS = 8_000_000
# Words held against the library at once; it takes longer over long texts.
LINES = 50
MERGE_TYPE, NORMAL, USER_DEFINED, UNUSED = 2, 1, 4, 5


class PieceEncoder:
    """Encodes with the vocabulary of one model file, texts as they are but for their spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            data = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        spaces = model.normalizer_spec
        self.ids = {p.piece: np.int32(i).tobytes() for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        if (model.trainer_spec.model_type != MERGE_TYPE or not model.trainer_spec.byte_fallback
                or {p.type for p in model.pieces} & {USER_DEFINED, UNUSED} or any(map(JOINS_WORDS.search, self.ids))
                or spaces.precompiled_charsmap or spaces.remove_extra_whitespaces or not spaces.add_dummy_prefix):
            raise ValueError(f"{path}: needs a merge-type vocabulary with byte pieces that leaves texts as they are "
                             "and keeps words apart")
        self.library = SentencePieceProcessor(model_proto=data)
        self.bytes = [np.int32(self.library.piece_to_id(f"<0x{b:02X}>")).tobytes() for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.doubtful: set[str] = set()
        self.held = 0

    def merged(self, word: str) -> list[str]:
        """The pieces of ``word``."""
        symbols, costs = list(word), self.costs
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        agenda = [(costs[piece], i, i + 1, piece) for i, piece in enumerate(map(add, symbols, symbols[1:])) if piece in costs]
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            # A symbol that has been merged since no longer gives this piece.
            if symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            follows, precedes = after[right], before[left]
            after[left] = follows
            if follows < last:
                before[follows] = left
                if (longer := piece + symbols[follows]) in costs:
                    heappush(agenda, (costs[longer], left, follows, longer))
            if precedes >= 0 and (longer := symbols[precedes] + piece) in costs:
                heappush(agenda, (costs[longer], precedes, left, longer))
        return [s for s in symbols if s]

    def _same_as_library(self, words: list[str]) -> bool:
        """Whether the library gives the remembered ids for ``words``, each on a line of its own."""
        line = self.bytes[ord("\n")]
        own = self.ids[BLANK] + line + line.join([self.known[w] for w in words])
        return np.frombuffer(own, np.int32).tolist() == self.library.encode("\n" + "\n".join(words))

    def _learn(self, words: list[str]) -> None:
        self.held += sum(map(len, words))
        for word in words:
            self.known[word] = b"".join([self.ids.get(p) or b"".join([self.bytes[b] for b in p.encode()]) for p in self.merged(word)])
        for i in range(0, len(words), LINES):
            if not self._same_as_library(words[i : i + LINES]):
                self.doubtful.update(w for w in words[i : i + LINES] if not self._same_as_library([w]))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bool]]:
        """The ids of each text, and whether the library agrees with them."""
        cut = [WORDS.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        words = set().union(*cut)
        new = words.difference(self.known)
        if self.held + sum(map(len, new)) > MOST_CHARACTERS:
            self.known, self.doubtful, self.held, new = {}, set(), 0, words
        self._learn(list(new))
        for found in cut:
            yield (np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32),
                   not self.doubtful or self.doubtful.isdisjoint(found))


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """One encoder per worker and file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, decoded and agrees for every row of ``docs``.

    ``ids`` is the text in pieces of the vocabulary file ``model``, without begin or
    end ids, and ``decoded`` the text that these ids give back. ``agrees`` tells
    whether the sentencepiece library finds the same ids for all its words. Null counts as an empty
    text, which has no ids; ids of documents may be missing or repeated. ``model``
    must be readable on every executor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for b in small_parts(batches):
            if b.num_rows:
                ids, agrees = zip(*coder.encode([text or "" for text in b["text"].to_pylist()]))
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array([coder.library.decode(found.tolist()) for found in ids], pa.string()), pa.array(agrees)],
                    ["doc_id", "ids", "decoded", "agrees"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string, agrees boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of all documents in the 32k piece vocabulary, which
    lies in the folder that TOKENIZER_DIR names unless ``model`` is given."""
    found = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
