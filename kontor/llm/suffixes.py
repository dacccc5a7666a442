"""Repeated byte strings by suffix arrays.

Runs of bytes that may recur are gathered by anchor (see ``repeats``), and each
shard sorts all suffixes of its runs by induced sorting: suffixes are classed as
smaller or larger than their successor, the substrings between leftmost smaller
positions are sorted and named, the names are sorted recursively by pairs, and
the order of all suffixes follows from theirs in linear passes. Common prefixes
of neighbours are computed in text order, where they follow from one another
along each diagonal. Neighbours with a long enough common prefix are copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kontor.llm.repeats import BASE, covered, identified, mixed, repeated_windows, small_parts

GRAM = 20
_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_hashes(data: bytes) -> np.ndarray:
    return _BYTE_HASHES[np.frombuffer(data, np.uint8)]


def cut_bytes(data: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    return [data[a:b] for a, b in zip(starts, ends)]


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each position the first true one from there on; the length if none."""
    at = np.where(flags, np.arange(len(flags)), len(flags))
    return np.minimum.accumulate(at[::-1])[::-1]


def _induce(t: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of the leftmost smaller ones (``seeds``).

    One pass over the character buckets upwards places the larger suffixes, one
    downwards the smaller ones. A bucket is read in waves, as placing suffixes
    may add to the bucket that is being read.
    """
    n, top = len(t), int(t.max()) + 1
    ends = np.cumsum(np.bincount(t, minlength=top))
    starts = ends - np.bincount(t, minlength=top)
    order = np.full(n, -1, np.int64)
    seed_ends = np.cumsum(np.bincount(t[seeds], minlength=top))

    def place(read: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        before = read[read > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        chars = t[before]
        by_char = np.argsort(chars, kind="stable")
        chars = chars[by_char]
        new = np.flatnonzero(np.append(True, chars[1:] != chars[:-1]))
        sizes = np.diff(np.append(new, len(chars)))
        rank = np.arange(len(chars)) - np.repeat(new, sizes)
        order[edge[chars] + step * rank - (step < 0)] = before[by_char]
        edge[chars[new]] += step * sizes

    head = starts.copy()
    for c in np.flatnonzero(ends > starts).tolist():
        read = starts[c]
        while read < head[c]:
            wave, read = order[read : head[c]], head[c]
            place(wave, False, head, 1)
        place(seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]], False, head, 1)
    tail = ends.copy()
    for c in np.flatnonzero(ends > starts)[::-1].tolist():
        read = ends[c]
        while read > tail[c]:
            wave, read = order[tail[c] : read][::-1], tail[c]
            place(wave, True, tail, -1)
        place(order[starts[c] : head[c]][::-1], True, tail, -1)
    order[0] = n - 1  # the end mark, which no suffix precedes in the order
    return order


def suffix_array(t: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``t`` by at least their first ``depth`` characters.

    ``t`` holds small positive integers and a single 0 at its end.
    """
    n = len(t)
    differs = np.append(t[1:] != t[:-1], True)
    rises = np.append(t[1:] > t[:-1], True)
    smaller = rises[_next_true(differs)]
    leftmost = np.flatnonzero(smaller & np.append(False, ~smaller[:-1]))
    if len(leftmost) < 2:
        return _induce(t, smaller, leftmost)
    # Sorted by their first character only, the leftmost smaller suffixes come out of
    # one induction in the order of their substrings.
    by_first = leftmost[np.argsort(t[leftmost], kind="stable")]
    order = _induce(t, smaller, by_first)
    marked = np.zeros(n, bool)
    marked[leftmost] = True
    order = order[marked[order]]
    # Equal substrings are neighbours now and get one name. They reach up to and
    # including the next leftmost smaller position.
    index = np.zeros(n, np.int64)
    index[leftmost] = np.arange(len(leftmost))
    up = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, BASE, np.uint64)))
    down = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(mixed(t.astype(np.uint64) + np.uint64(1)) * up[:n]))
    stop = np.minimum(np.append(leftmost[1:], n - 1) + 1, n)
    print_of = mixed((sums[stop] - sums[leftmost]) * down[leftmost] + (stop - leftmost).astype(np.uint64))[index[order]]
    names = np.empty(len(leftmost), np.int64)
    names[index[order]] = np.cumsum(np.append(False, print_of[1:] != print_of[:-1]))
    # Each round names pairs of neighbouring names, so names reach twice as far.
    reach = 1
    while names.max() + 1 < len(names) and reach < depth:
        later = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 1) + later, return_inverse=True)[1]
        reach *= 2
    return _induce(t, smaller, leftmost[np.argsort(names, kind="stable")])


def long_prefixes(t: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``: does it share ``length`` characters with the one
    before it? All of them are at least that long."""
    before = np.full(len(t), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    if not len(at):
        return np.zeros(len(order), bool)
    # In text order, pairs that move on together lie on one diagonal. Comparing
    # single characters settles them all but for what follows the last pair.
    last = np.append((np.diff(at) != 1) | (np.diff(before[at]) != 1), True)
    end = _next_true(last)
    unequal = _next_true(t[at] != t[before[at]])
    common = np.zeros(len(at), np.int64)
    close = np.flatnonzero(last)
    reach = np.zeros(len(close), np.int64)
    going = np.arange(len(close))
    for k in range(length):
        going = going[t[at[close[going]] + k] == t[before[at[close[going]]] + k]]
        reach[going] += 1
    common[close] = reach
    common = np.where(unequal < end, unequal - np.arange(len(at)), end - np.arange(len(at)) + common[end])
    long = np.zeros(len(t), bool)
    long[at] = common >= length
    return long[order]


def locate(window: int, pieces: pa.Table) -> pa.Table:
    """Windows of ``pieces`` whose bytes also start earlier in the table's documents."""
    texts = pieces["piece"].to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    t = np.append(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1, np.uint16(0))
    piece = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    offset = np.arange(len(t) - 1) - first[piece]
    fits = np.append(offset + window <= sizes[piece], False)
    order = suffix_array(t, window)
    order = order[fits[order]]
    groups = np.flatnonzero(~long_prefixes(t, order, window))
    # Documents by rank, then places in them: one number that tells which is earlier.
    docs = np.array(list(zip(pieces["ord"].to_pylist(), pieces["tie"].to_pylist())), dtype="i8,i8")
    rank = np.unique(docs, return_inverse=True)[1]
    start = pieces["start"].to_numpy().astype(np.int64)
    place = (rank[piece[order]] << 32) + start[piece[order]] + offset[order]
    earliest = np.minimum.reduceat(place, groups) if len(groups) else place
    repeated = np.sort(order[place > np.repeat(earliest, np.diff(np.append(groups, len(order))))])
    new = np.flatnonzero(np.append(True, (np.diff(repeated) != 1) | (np.diff(piece[repeated]) != 0))[: len(repeated)])
    begin = repeated[new]
    of = piece[begin]
    return pa.table([pieces["ord"].take(pa.array(of)), pieces["tie"].take(pa.array(of)),
                     pa.array((start[of] + offset[begin]).astype(np.int32)),
                     pa.array(np.diff(np.append(new, len(repeated))).astype(np.int32))], ["ord", "tie", "start", "n"])


def remove_repeated_bytes(docs: DataFrame, window: int = 100, with_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text for every row.

    A byte goes if a string of ``window`` bytes over it also starts earlier: in a
    document with a smaller ``doc_id`` or before it in the same one. What is left
    is joined; a character that lost some of its bytes shows as U+FFFD in
    ``kept_text`` (null unless ``with_text``), while the digest is that of the bytes. Null counts as empty;
    rows without an id count as the last documents, and rows that repeat an id
    and its text are one document.
    """
    named = identified(docs)
    spans = repeated_windows(named, window, GRAM, byte_hashes, cut_bytes, lambda t: locate(window, t), within=True)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_parts(batches):
            rows = []
            for text, found in zip(b["text"], b["spans"]):
                data = text.as_py().encode("utf-8", "surrogatepass")
                gone = covered(found, window, len(data))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
                spans_of = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans_of, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace") if with_text else None))
            n, removed, count, digest, kept = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(digest, pa.string()), pa.array(kept, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return named.join(spans, ["ord", "tie"], "left").select("doc_id", "text", "spans").mapInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 100-byte strings that start earlier."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False).drop("kept_text")
