"""Candidates for repeated passages, found without comparing all positions.

A window is a fixed number of units (bytes or words). Each window is filed under
its anchor: the smallest hash of the short grams it holds. Equal windows have
equal anchors wherever they stand, and neighbouring windows mostly share one, so
a document yields a short list of runs of windows, each with an anchor and a
hash of the units it spans. Spark brings the runs of an anchor together:

* an anchor that occurs once holds no repeat and is dropped; one that recurs inside
  its only run may hold some, and the run is compared with itself;
* a later run over the same units as an earlier one is a repeat as a whole;
* the first runs of an anchor whose surroundings differ are compared window by
  window. Only these need their text, and their number follows the edges of
  copied passages, not the copies;
* where these are too many for one task, as around a passage that a large part of
  the documents has, Spark groups their single windows by hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root, ship_package

LAST_ID = (1 << 63) - 1
# Odd multipliers for polynomial and finishing hashes.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SEGMENT = 1 << 20
BLOCK_BYTES = 4 << 20
PART_ROWS = 500
# Units of differing runs that one task compares for one anchor.
CROWDED_UNITS = 1 << 19
RUN = "ord long, tie int, anchor long, body long, start int, n int, again boolean"

_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            _POWERS[name] = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(MIX)
    return (h ^ (h >> np.uint64(29))) * np.uint64(MIX)


def _extremes(values: np.ndarray, wide: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest (``pick``) of every ``wide`` neighbours."""
    have = 1
    while 2 * have <= wide:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[: have - wide], values[wide - have :]) if wide > have else values


def _recurs(hashes: np.ndarray, least: np.ndarray, grams: int) -> np.ndarray:
    """For each run of equal ``least``, whether its anchor stands in it more than once.

    A gram is an anchor if it is the smallest of some window. The places
    of one run's anchor follow each other at most ``grams`` apart, with no other
    anchor between, and runs and their places come in the same order.
    """
    edge = np.zeros(grams - 1, np.uint64)
    places = np.flatnonzero(hashes == _extremes(np.concatenate((edge, least, edge)), grams, np.maximum))
    held = hashes[places]
    new = np.flatnonzero(np.append(True, (held[1:] != held[:-1]) | (np.diff(places) > grams)))
    return np.diff(np.append(new, len(places))) > 1


def runs(values: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, body, start, n, again) of all windows over ``values`` (one hash a
    unit), as arrays; ``again`` tells that the anchor recurs inside the run. Long
    documents come in several parts."""
    for at in range(0, len(values) - window + 1, SEGMENT):
        part = values[at : at + SEGMENT + window - 1]
        up, down = _powers(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])))
        hashes = mixed((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1])
        least = _extremes(hashes, window - gram + 1, np.minimum)
        start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        n = np.diff(np.append(start, len(least)))
        body = mixed((sums[start + n + window - 1] - sums[start]) * down[start] + n.astype(np.uint64))
        yield (least[start].view(np.int64), body.view(np.int64), (start + at).astype(np.int32), n.astype(np.int32),
               _recurs(hashes, least, window - gram + 1))


def window_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """A hash of each window over ``values``, the same wherever the window stands."""
    up, down = _powers(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])))
    return mixed((sums[window:] - sums[:-window]) * down[: len(values) - window + 1]).view(np.int64)


def identified(docs: DataFrame) -> DataFrame:
    """doc_id and text with (ord, tie), which order and name the documents: null
    ids come last, and only rows with equal id and text share both."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("ord"), F.hash("text").alias("tie"), "text")


def repeated_windows(
    docs: DataFrame, window: int, gram: int, units: Callable[[bytes], np.ndarray],
    cut: Callable[[bytes, list[int], list[int]], list[bytes]], compare: Callable[[pa.Table], pa.Table], within: bool,
) -> DataFrame:
    """(ord, tie, spans): for each document, all ranges (start, n) of windows whose
    units also start earlier.

    ``docs`` is ``identified``. ``units`` hashes the units of a text and ``cut``
    gives the bytes of unit ranges. ``compare`` gets runs with their text, all
    those of an anchor together, and returns the repeated ranges (ord, tie,
    start, n). With ``within``, earlier means a smaller document or an earlier
    start in the same one; without, a smaller document only.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_parts(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(7)]
            for order, tie, text in zip(b["ord"].to_pylist(), b["tie"].to_pylist(), b["text"]):
                for found in runs(units(text.as_py().encode("utf-8", "surrogatepass")), window, gram):
                    size = len(found[0])
                    for c, x in zip(columns, (np.full(size, order), np.full(size, tie, np.int32), *found)):
                        c.append(x)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 ["ord", "tie", "anchor", "body", "start", "n", "again"])

    found = docs.select("ord", "tie", "text").mapInArrow(describe, RUN)
    by_anchor, by_body = Window.partitionBy("anchor"), Window.partitionBy("anchor", "body").orderBy("ord", "tie", "start")
    first = F.first(F.struct("ord", "tie", *(["start"] if within else []))).over(by_body)
    known = found.repartition("anchor").select(
        "*", (first < F.struct("ord", "tie", *(["start"] if within else []))).alias("copy"))
    known = known.withColumn("differ", F.min("body").over(by_anchor) != F.max("body").over(by_anchor))
    inside = F.col("again") if within else F.lit(False)
    units_of = F.when(~F.col("copy"), F.col("n").cast("long") + window - 1)
    known = known.withColumn("crowded", F.coalesce(F.sum(units_of).over(by_anchor) > CROWDED_UNITS, F.lit(False)))
    marks = (known.where(F.col("copy") | F.col("differ") | inside).groupBy("ord", "tie").agg(
        F.collect_list(F.when(F.col("copy"), F.struct("start", "n"))).alias("copied"),
        F.collect_list(F.when(~F.col("copy") & ~F.col("crowded"), F.struct("anchor", "start", "n"))).alias("open"),
        F.collect_list(F.when(~F.col("copy") & F.col("crowded"), F.struct("start", "n"))).alias("single"))
        .checkpoint())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for order, tie, text, left in zip(b["ord"].to_pylist(), b["tie"].to_pylist(), b["text"], b["open"]):
                runs_of = pa.RecordBatch.from_struct_array(left.values)
                start, n = runs_of["start"].to_pylist(), runs_of["n"].to_pylist()
                pieces = cut(text.as_py().encode("utf-8", "surrogatepass"), start, [s + k + window - 1 for s, k in zip(start, n)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([order] * len(n), pa.int64()), pa.array([tie] * len(n), pa.int32()), runs_of["anchor"],
                     runs_of["start"], runs_of["n"], pa.array(pieces, pa.binary())],
                    ["ord", "tie", "anchor", "start", "n", "piece"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches):
            yield from compare(block).to_batches()

    # All columns of ``docs`` stay, so that Spark can reuse this shuffle of the texts where
    # the caller joins the result back to them.
    pieces = docs.join(marks.where(F.size("open") > 0).select("ord", "tie", "open"), ["ord", "tie"]).select(
        *docs.columns, "open").mapInArrow(fetch, "ord long, tie int, anchor long, start int, n int, piece binary")
    closer = (pieces.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(match, "ord long, tie int, start int, n int"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_parts(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for order, tie, text, left in zip(b["ord"].to_pylist(), b["tie"].to_pylist(), b["text"], b["single"]):
                values = units(text.as_py().encode("utf-8", "surrogatepass"))
                spans = [(run["start"], run["n"]) for run in left.as_py()]
                codes = np.concatenate([window_hashes(values[at : at + n + window - 1], window) for at, n in spans])
                starts = np.concatenate([np.arange(at, at + n, dtype=np.int32) for at, n in spans])
                by_code = np.lexsort((starts, codes))
                codes, starts = codes[by_code], starts[by_code]
                new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                # Inside a document, only the first place is new if later ones count as repeats.
                sizes = np.ones(len(new), np.int32) if within else np.diff(np.append(new, len(codes))).astype(np.int32)
                for c, x in zip(columns, (np.full(len(new), order), np.full(len(new), tie, np.int32), codes[new], sizes,
                                          starts[new] if within else starts)):
                    c.append(x)
            if columns[0]:
                order, tie, code, sizes, starts = map(np.concatenate, columns)
                places = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(starts))
                yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(tie), places, pa.array(code)],
                                                 ["ord", "tie", "starts", "code"])

    none = F.array().cast("array<struct<start:int,n:int>>")
    closer = closer.groupBy("ord", "tie").agg(F.collect_list(F.struct("start", "n")).alias("matched"))
    spans = marks.select("ord", "tie", "copied", "single").join(closer, ["ord", "tie"], "left")
    again = none
    crowds = marks.where(F.size("single") > 0).select("ord", "tie", "single")
    if not crowds.isEmpty():
        # Each hash leaves one row, its first document; all other windows are repeats.
        new = (docs.join(crowds, ["ord", "tie"]).select(*docs.columns, "single")
               .mapInArrow(spell, "ord long, tie int, starts array<int>, code long")
               .groupBy("code").agg(F.min(F.struct("ord", "tie", "starts")).alias("first"))
               .groupBy("first.ord", "first.tie").agg(F.flatten(F.collect_list("first.starts")).alias("new")))
        spans = spans.join(new, ["ord", "tie"], "left")
        windows = F.flatten(F.transform("single", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
        again = F.transform(F.array_except(windows, F.coalesce("new", F.array().cast("array<int>"))),
                            lambda s: F.struct(s.alias("start"), F.lit(1).alias("n")))
    return spans.select("ord", "tie", F.concat("copied", F.coalesce("matched", none), again).alias("spans"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about BLOCK_BYTES from rows sorted by anchor, never parting an
    anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for b in batches:
        if not b.num_rows:
            continue
        if size >= BLOCK_BYTES:
            anchors = b["anchor"].to_numpy()
            go_on = held[-1]["anchor"][-1].as_py()
            same = int(np.searchsorted(anchors, go_on, side="right"))
            if same:
                held.append(b.slice(0, same))
            if same < b.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
                b = b.slice(same)
            else:
                continue
        held.append(b)
        size += b.nbytes
    if held:
        yield pa.Table.from_batches(held)


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PART_ROWS, for work that holds several
    copies of the texts of a batch."""
    for b in batches:
        for at in range(0, b.num_rows, PART_ROWS):
            yield b.slice(at, PART_ROWS)


def covered(spans: pa.Scalar, window: int, length: int) -> np.ndarray:
    """Which of ``length`` units stand in a window of ``spans`` (null: none)."""
    edges = np.zeros(length + 1, np.int64)
    if spans.is_valid and len(spans):
        found = pa.RecordBatch.from_struct_array(spans.values)
        start = found["start"].to_numpy()
        np.add.at(edges, start, 1)
        np.add.at(edges, start + found["n"].to_numpy() + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
