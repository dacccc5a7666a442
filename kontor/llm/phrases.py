"""Passages that repeat across documents, by phrase automata.

Runs of words that may recur are gathered by anchor (see ``repeats``). Each shard
confirms which phrases of ``window`` words stand in more than one document,
compiles them into an Aho-Corasick automaton that knows the first document of
each, and streams its texts through it to locate every occurrence. Words of a
phrase that a document with a smaller ``doc_id`` also has are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from kontor.llm.repeats import covered, identified, repeated_windows, small_parts

GRAM = 4


def word_hashes(data: bytes) -> np.ndarray:
    words = data.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def cut_words(data: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    words = data.split()
    return [b" ".join(words[a:b]) for a, b in zip(starts, ends)]


def locate(window: int, pieces: pa.Table) -> pa.Table:
    """Windows of ``pieces`` whose phrase a smaller document in the table has."""
    import ahocorasick

    docs = list(zip(pieces["ord"].to_pylist(), pieces["tie"].to_pylist()))
    # Latin-1 gives one character a byte, so positions stay positions.
    texts = [p.decode("latin-1").split(" ") for p in pieces["piece"].to_pylist()]
    first: dict[str, tuple[int, int]] = {}
    recurring: set[str] = set()
    for doc, words in zip(docs, texts):
        for i in range(len(words) - window + 1):
            phrase = " ".join(words[i : i + window])
            known = first.setdefault(phrase, doc)
            if known != doc:
                recurring.add(phrase)
                first[phrase] = min(known, doc)
    automaton = ahocorasick.Automaton()
    for phrase in recurring:
        automaton.add_word(f" {phrase} ", first[phrase])
    found: list[tuple[int, int, int]] = []
    if recurring:
        automaton.make_automaton()
        for doc, begin, words in zip(docs, pieces["start"].to_pylist(), texts):
            ends = {e: i for i, e in enumerate(np.cumsum([len(w) + 1 for w in words]).tolist())}
            found += [(*doc, begin + ends[e] - window + 1)
                      for e, smallest in automaton.iter(f" {' '.join(words)} ") if smallest < doc]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                     pa.array([1] * len(found), pa.int32())], ["ord", "tie", "start", "n"])


def remove_repeated_phrases(docs: DataFrame, window: int = 13, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept_text for every row.

    ``kept_text`` joins the remaining words by one space (null unless ``with_text``). Null and empty texts
    have no words. Repeats within a document, or between rows that repeat its id
    and text, stay; rows without an id count as the last documents.
    """
    named = identified(docs)
    spans = repeated_windows(named, window, GRAM, word_hashes, cut_words, lambda t: locate(window, t), within=False)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_parts(batches):
            rows = []
            for text, found in zip(b["text"], b["spans"]):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                gone = covered(found, window, len(words))
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
                rows.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace") if with_text else None))
            n, removed, digest, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return named.join(spans, ["ord", "tie"], "left").select("doc_id", "text", "spans").mapInArrow(
        strip, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 13-word phrases that earlier documents have."""
    return remove_repeated_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False).drop("kept_text")
