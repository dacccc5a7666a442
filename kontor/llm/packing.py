"""Packing documents into training sequences without changing their order.

Documents are tokenised, ended by an end token and laid end to end in the order
of ``doc_id``. Dynamic programming then chooses where sequences end: at the end
of a document for free, at the end of a sentence for a small penalty, and
anywhere else for a larger one, so that padding plus penalties is least. The
best start of a sequence that ends at a given cut is the minimum over a sliding
window of earlier cuts, kept in a monotone queue, so the work is linear.

Spark range-partitions the documents, and each range is packed on its own: a
range adds at most one part-filled sequence.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.session import ship_package

END_ID = 2
SPECIAL = "<|endoftext|>"
# Words remembered per worker, and tokens that are planned at once; both bound
# memory and leave results as they are (but for where a block ends).
MOST_WORDS = 1_000_000
BLOCK_TOKENS = 1 << 20
SENTENCE_COST, ANYWHERE_COST = 24, 256
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordTokenizer:
    """Token ids of texts, computed once per distinct word.

    The vocabulary merges within words only and drops white space, so the ids of
    a text are those of its space-separated parts in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.special = self.model.token_to_id(SPECIAL)
        ends = [self.model.token_to_id(x + "</w>") for x in ".!?"]
        # A full stop or comma after an ASCII letter or digit is a token of its own. Other
        # letters may be split into letter and mark, and the mark joins the full stop.
        self.marks = {m: np.array(self.model.encode(m, add_special_tokens=False).ids, np.uint32).tobytes() for m in ".,"}
        self.sentence_ends = np.array([i for i in ends if i is not None], np.uint32)

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > MOST_WORDS:
            self.known.clear()
        marked = {w: w[:-1] for w in words if w[-1:] in self.marks and w[-2:-1].isascii() and w[-2:-1].isalnum()}
        plain = []
        for w in words.difference(marked).union(set(marked.values()).difference(self.known)):
            if self.special is None or "<|" in w or "|>" in w:
                self.known[w] = np.array(self.model.encode(w, add_special_tokens=False).ids, np.uint32).tobytes()
            else:
                plain.append(w)
        for i in range(0, len(plain), 200):
            part = plain[i : i + 200]
            found = self.model.encode_batch_fast([SPECIAL.join(part)], add_special_tokens=False)
            ids = np.array(found[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.special)
            for w, a, b in zip(part, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True):
                self.known[w] = ids[a:b].tobytes()
        for w, stem in marked.items():
            self.known[w] = self.known[stem] + self.marks[w[-1]]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text with the end token, as unsigned 32-bit numbers."""
        end = np.array([END_ID], np.uint32).tobytes()
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) + len(new) > MOST_WORDS:
                    new = set(words)
                self._learn(new)
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, np.uint32)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker and file, kept between tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def choose_cuts(positions: list[int], costs: list[int], size: int) -> list[int]:
    """Ends of the sequences, as positions, from 0 to the last position.

    ``positions`` are the allowed cuts in ascending order, no two more than
    ``size`` apart, and ``costs`` what each costs. A sequence costs what it
    lacks to ``size``.
    """
    best, back = [0], [0]
    at = [0, *positions]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + position, cut), ascending in both
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0][1]] < end - size:
            queue.popleft()
        value, i = queue[0]
        total = value + size - end + costs[j - 1]
        best.append(total)
        back.append(i)
        total += end
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _allowed(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Allowed cuts of a block and their costs; long gaps get a cut after every
    ``size`` tokens and one before the next allowed cut by as much."""
    cost = np.zeros(len(ids) + 1, np.int64)
    cost[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_COST
    cost[ends] = -1
    at = np.flatnonzero(cost)
    for i in np.flatnonzero(np.diff(np.concatenate(([0], at))) > size):
        a, b = (at[i - 1] if i else 0), at[i]
        more = np.concatenate((np.arange(a + size, b, size), np.arange(b - size, a, -size)))
        cost[more] = ANYWHERE_COST
    at = np.flatnonzero(cost)
    return at.tolist(), np.maximum(cost[at], 0).tolist()


def pack(docs: Iterator[tuple[int | None, np.ndarray]], size: int, sentence_ends: np.ndarray,
         first_sequence: int = 0, block: int = BLOCK_TOKENS) -> Iterator[tuple]:
    """Pieces, as rows of SCHEMA, of documents given as (doc_id, ids) in order.

    The documents are planned a block at a time; the last sequence of a block is
    planned again with the next one, so blocks leave no padding.
    """
    held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids before, all its ids, ids here
    waiting, sequence = 0, first_sequence

    def flush(last: bool) -> Iterator[tuple]:
        nonlocal held, waiting, sequence
        ends = np.cumsum([len(h[3]) for h in held])
        cuts = choose_cuts(*_allowed(np.concatenate([h[3] for h in held]), ends, sentence_ends, size), size)
        if not last:
            cuts.pop()
        k, used, begin = 0, 0, 0
        for cut in cuts:
            at = begin
            while at < cut:
                doc_id, before, total, ids = held[k]
                take = min(len(ids) - used, cut - at)
                part = ids[used : used + take]
                yield doc_id, before + used, take, zlib.crc32(part.tobytes()), total, sequence, at - begin
                at, used = at + take, used + take
                if used == len(ids):
                    k, used = k + 1, 0
            begin, sequence = cut, sequence + 1
        held = held[k:]
        if used:
            doc_id, before, total, ids = held[0]
            held[0] = (doc_id, before + used, total, ids[used:])
        waiting = sum(len(h[3]) for h in held)

    for doc_id, ids in docs:
        held.append((doc_id, 0, len(ids), ids))
        waiting += len(ids)
        if waiting >= block:
            yield from flush(last=False)
    if held:
        yield from flush(last=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096) -> DataFrame:
    """One row per piece of a document (columns: SCHEMA).

    Sequences hold up to ``size`` tokens and are padded to it. A null or empty
    text is its end token alone. Rows with a null ``doc_id`` are packed last.
    An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_path)

        def encoded():
            for b in batches:
                ids = b["doc_id"].to_pylist()
                yield from zip(ids, words.encode(t.as_py() or "" for t in b["text"]))

        rows: list[tuple] = []
        names = [f.split()[0] for f in SCHEMA.split(", ")]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for row in pack(encoded(), size, words.sentence_ends, TaskContext.get().partitionId() << 40):
            rows.append(row)
            if len(rows) == 10_000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return (docs.select("doc_id", "text").repartitionByRange(F.asc_nulls_last("doc_id"))
            .sortWithinPartitions(F.asc_nulls_last("doc_id")).mapInArrow(run, SCHEMA))


def default_vocabulary() -> str:
    """The file ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
