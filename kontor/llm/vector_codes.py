"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

The codebooks come from Ball k-means. The parts assigned to an entry form a ball
around it. Twice the ball's radius tells which other entries can be nearer to any part
in it. A part closer to its entry than half the way to the next one lies in the
ball's stable core and needs no further look; any other lies in a ring that names the few
neighbours it is compared with. The outcome is that of comparing all entries, exactly,
as components are whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.session import checkpoint_root, ship_package

SCALE = 4096
# Scaled components stop here, so that squared distances fit a long in up to 4096 dimensions.
LARGEST = 1 << 24


def whole_numbers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Scaled components, rounded down, as (vector, part, component); zeros fill up short vectors."""
    sizes = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), parts * width), np.int64)
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    found[np.arange(parts * width) < sizes[:, None]] = np.clip(scaled, -LARGEST, LARGEST)
    return found.reshape(len(vectors), parts, width)


def nearest(x: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each row of ``x``, the lowest among equals, and the
    squared distance. ``ball`` holds the entry that each row is thought to belong to."""
    best, error = ball.copy(), ((x - entries[ball]) ** 2).sum(axis=1)
    for own in np.unique(ball):
        rows = np.flatnonzero(ball == own)
        # An entry can be as near as the own one only if a quarter of its squared distance from that is within the part's.
        quarter = (((entries - entries[own]) ** 2).sum(axis=1) + 3) // 4
        neighbours = np.flatnonzero((quarter <= error[rows].max()) & (np.arange(len(entries)) != own))
        neighbours = neighbours[np.argsort(quarter[neighbours], kind="stable")]
        rings = np.searchsorted(quarter[neighbours], error[rows], side="right")
        for k, entry in enumerate(neighbours.tolist()):
            reached = rows[rings > k]
            distance = ((x[reached] - entries[entry]) ** 2).sum(axis=1)
            nearer = (distance < error[reached]) | ((distance == error[reached]) & (entry < best[reached]))
            best[reached[nearer]], error[reached[nearer]] = entry, distance[nearer]
    return best, error


def _assigned(rows: DataFrame, books: np.ndarray, schema: str, give: Callable) -> DataFrame:
    """``give(batches)``, which gets each batch with its numbers, codes and errors by part."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
            for b in batches:
                if b.num_rows:
                    x = whole_numbers(b["vector"], parts, width)
                    balls = np.frombuffer(b"".join(b["code"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                    each = [nearest(x[:, p], books[p], balls[:, p]) for p in range(parts)]
                    yield b, x, np.stack([code for code, _ in each], axis=1), np.stack([error for _, error in each], axis=1)

        yield from give(found())

    return rows.mapInArrow(run, schema)


def _with_codes(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with their ``code`` as bytes and the ``error`` summed over the parts."""
    def give(found: Iterator) -> Iterator[pa.RecordBatch]:
        for b, _, codes, errors in found:
            code = [c.tobytes() for c in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([b["number"], b["vector"], pa.array(code, pa.binary()), pa.array(errors.sum(axis=1))],
                                             ["number", "vector", "code", "error"])

    return _assigned(rows, books, "number struct<vec_id:long,label:int>, vector array<float>, code binary, error long", give)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry moved to the mean of its parts, rounded down."""
    parts, size, width = books.shape

    def give(found: Iterator) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width + 1), np.int64)
        for _, x, codes, _ in found:
            slots = (codes + size * np.arange(parts)).ravel()
            by_slot = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[by_slot], return_index=True)
            counted = np.concatenate((x.reshape(len(slots), width), np.ones((len(slots), 1), np.int64)), axis=1)
            sums[used] += np.add.reduceat(counted[by_slot], first)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    # Every task gives one sum for each number in the codebooks.
    totals = _assigned(rows, books, "place long, total long", give).groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros(parts * size * (width + 1), np.int64)
    for place, total in totals:
        sums[place] = total
    sums = sums.reshape(parts, size, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every usable row, and the codebooks.

    ``vectors`` has vec_id, embedding and label. Rows whose embedding is null or holds
    a null, NaN or infinite component are left out. Components are scaled by SCALE and rounded
    down. Embeddings are cut into ``parts`` equal parts; those shorter than the longest, or than
    a multiple of ``parts``, count as ending in zeros. Each part's codebook starts
    with the first ``entries`` vectors by vec_id (missing ids last, equal ids by their embedding;
    fewer vectors give fewer entries) and is fitted to all vectors in ``rounds`` rounds. ``code`` has a byte for each part, ``error`` is the
    squared distance to the entries. The codebooks are an array (part, entry, component).
    """
    checkpoint_root(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.struct(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label")).alias("number"),
        F.col("embedding").cast("array<float>").alias("vector"), F.lit(bytes(parts)).alias("code"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    first = rows.orderBy(F.asc_nulls_last("number.vec_id"), "vector").limit(entries).select("vector").toArrow()
    width = -(-longest // parts)
    books = whole_numbers(first["vector"].combine_chunks(), parts, width).transpose(1, 0, 2)
    if len(first):
        # The balls of the first round serve all later ones; any ball gives right results, a close one gives them fast.
        rows = _with_codes(rows, books).drop("error").checkpoint()
        for _ in range(rounds):
            books = _means(rows, books)
    return _with_codes(rows, books).select("number.*", "code", "error"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all usable embeddings, with their errors and those of their labels."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
