"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model gives the chance that a document is rated above each
grade: one weight vector over hashed features of the text is shared by all
grades, and ordered thresholds tell them apart. Most features describe how a
text is written: short patterns of letters, digits, spaces and punctuation, and words
that repeat their predecessor. The others tell which of a few hashed words occur in
it, those whose frequency differs most between the grades.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.labelled import labelled_sample
from kontor.llm.search import terms_of
from kontor.session import ship_package

BUCKETS = 1024
PATTERN = 3
# Slots that words are hashed to, and how many of them become features. A slot counts in the sample from LEAST_TEXTS on.
SLOTS, CHOSEN, LEAST_TEXTS = 1 << 14, 256, 5
STEPS, RATE, DECAY = 300, 0.05, 1e-4


def _classes() -> np.ndarray:
    """Byte to class: letters by case, digits and non-ASCII bytes share one
    class each; every other character is its own."""
    kinds = np.arange(256, dtype=np.uint32)
    kinds[ord("a") : ord("z") + 1] = ord("a")
    kinds[ord("A") : ord("Z") + 1] = ord("A")
    kinds[ord("0") : ord("9") + 1] = ord("0")
    kinds[128:] = ord("a")
    return kinds


CLASSES = _classes()


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed character patterns, and last the
    share of words that repeat the word before."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = np.zeros(BUCKETS + 1, np.float32)
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    if len(kinds) >= PATTERN:
        code = np.zeros(len(kinds) - PATTERN + 1, np.uint32)
        for i in range(PATTERN):
            code = code * np.uint32(257) + kinds[i : len(kinds) - PATTERN + 1 + i]
        slot = (code * np.uint32(2654435761)) >> np.uint32(22)
        found[:BUCKETS] = np.sqrt(np.bincount(slot, minlength=BUCKETS) / len(code))
    words = data.split()
    if len(words) > 1:
        found[BUCKETS] = sum(map(eq, words, words[1:])) / (len(words) - 1)
    return found


def word_slots(text: str | None) -> np.ndarray:
    """The slots of all words of a text, each once."""
    words = set(terms_of(text))
    return np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % SLOTS)


def telling_slots(held: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """The slots whose share of texts differs most between the grades. ``held`` has a bit
    for each text and slot."""
    sizes = np.bincount(grades, minlength=n_grades)
    counts = np.zeros((n_grades, SLOTS))
    for g in range(n_grades):
        of_grade = np.flatnonzero(grades == g)
        for at in range(0, len(of_grade), 1000):  # bounds memory
            counts[g] += np.unpackbits(held[of_grade[at : at + 1000]], axis=1).sum(axis=0)
    total = counts.sum(axis=0)
    share = total / len(grades)
    apart = ((counts - share * sizes[:, None]) ** 2 / np.maximum(sizes, 1)[:, None]).sum(axis=0) / np.maximum(share * (1 - share), 1e-9)
    apart[total < LEAST_TEXTS] = 0
    return np.argsort(-apart, kind="stable")[:CHOSEN]


def word_features(slots: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One number for each chosen slot; ``place`` gives its place or -1. Words of short texts count for more."""
    found = np.zeros(CHOSEN, np.float32)
    known = place[slots]
    found[known[known >= 0]] = 4 / np.sqrt(max(len(slots), 1))
    return found


def _above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above each threshold, one column per threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -40, 40)))


def fit(x: np.ndarray, grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by gradient
    steps with momentum and per-weight scaling on the mean log loss. A grade counts in
    proportion to the root of its size, so that rare grades are not passed over."""
    k = n_grades - 1
    each = (1 / np.sqrt(np.maximum(np.bincount(grades, minlength=n_grades), 1)))[grades]
    each /= each.mean()
    share = np.clip([((grades > g) * each).mean() for g in range(k)], 1e-3, 1 - 1e-3)
    first = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(k))
    # Thresholds are the first one plus exponentials, so they cannot cross.
    p = np.concatenate((np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-3))))
    m, v = np.zeros_like(p), np.zeros_like(p)
    y = grades[:, None] > np.arange(k)[None, :]
    for step in range(1, STEPS + 1):
        w, gaps = p[: -k], np.exp(p[len(p) - k + 1 :])
        thresholds = p[len(p) - k] + np.concatenate(([0], np.cumsum(gaps)))
        wrong = (_above(x @ w.astype(x.dtype), thresholds) - y) * each[:, None]
        by_threshold = -wrong.mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        grad = np.concatenate((x.T @ wrong.sum(axis=1).astype(x.dtype) / len(x) + DECAY * w, later[:1], later[1:] * gaps))
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return p[: -k], p[len(p) - k] + np.concatenate(([0], np.cumsum(np.exp(p[len(p) - k + 1 :]))))


def chances(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, most_rows: int = 10_000) -> Callable[[Column], Column]:
    """A model of ``ratings`` as a function of a text column: an array with the chances of a grade
    above 0, above 1 and so on.

    ``ratings`` holds the doc_id of rows in ``docs`` and their grade (0 to n_grades - 1; others and
    nulls are left out); at most ``most_rows`` of them are used. Null and empty texts are
    scored like any other, by the thresholds alone. Without usable ratings the arrays are null.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b["text"].to_pylist()
            bits = np.zeros((len(texts), SLOTS), np.uint8)
            for row, text in enumerate(texts):
                bits[row, word_slots(text)] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).astype(np.float16).tobytes() for t in texts], pa.binary()),
                 pa.array([held.tobytes() for held in np.packbits(bits, axis=1)], pa.binary()), b["grade"].cast(pa.int32())],
                ["x", "held", "grade"])

    usable = ratings.where(F.col("grade").between(0, n_grades - 1)).select("doc_id", "grade")
    sample = labelled_sample(docs, usable, most_rows).mapInArrow(describe, "x binary, held binary, grade int").toArrow()
    if not len(sample):
        return lambda text: F.lit(None).cast("array<double>")
    grades = sample["grade"].to_numpy()
    held = np.frombuffer(b"".join(sample["held"].to_pylist()), np.uint8).reshape(len(sample), -1)
    place = np.full(SLOTS, -1)
    place[telling_slots(held, grades, n_grades)] = np.arange(CHOSEN)
    words = [word_features(np.flatnonzero(np.unpackbits(bits)), place) for bits in held]
    style = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(len(sample), -1)
    weights, thresholds = fit(np.concatenate((style.astype(np.float32), words), axis=1), grades, n_grades)
    by_style, by_word = weights[: BUCKETS + 1], weights[BUCKETS + 1 :]

    @F.arrow_udf("array<double>")
    def above(texts: pa.Array) -> pa.Array:
        scores = np.fromiter((features(t) @ by_style + word_features(word_slots(t), place) @ by_word
                              for t in (text.as_py() for text in texts)), np.float64, len(texts))
        found = _above(scores, thresholds)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * (n_grades - 1), pa.int32()), pa.array(found.ravel()))

    return above


def accepted(above: Column, accept_from: int = 1, least_chance: float = 0.5) -> Column:
    """Whether the grade is at least ``accept_from`` with ``least_chance``; true without a model."""
    return F.coalesce(F.get(above, F.lit(accept_from - 1)) >= least_chance, F.lit(True))


def rate(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, accept_from: int = 1, least_chance: float = 0.5,
         most_rows: int = 10_000) -> DataFrame:
    """doc_id, expected_grade, grade, tail_chance and accepted for every row of ``docs``.

    ``grade`` is the highest that is more likely reached than not, and ``tail_chance`` the chance of
    at least ``accept_from``; a document is accepted if that reaches ``least_chance``. Without
    usable ratings (see ``chances``) every document is accepted, with nulls for the rest.
    """
    above = F.col("above")
    return docs.select("doc_id", chances(docs, ratings, n_grades, most_rows)(F.col("text")).alias("above")).select(
        "doc_id", F.aggregate(above, F.lit(0.0), lambda a, x: a + x).alias("expected_grade"),
        F.when(above.isNotNull(), F.size(F.filter(above, lambda x: x > 0.5))).alias("grade"),
        F.get(above, F.lit(accept_from - 1)).alias("tail_chance"), accepted(above, accept_from, least_chance).alias("accepted"))


def graded(labels: DataFrame) -> DataFrame:
    """Labels as ratings: 0 poor, 1 well written but toxic, 2 well written."""
    grade = F.when(F.col("quality") == 0, 0).when(F.coalesce("toxic", F.lit(0)) == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and acceptance of all documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return rate(spark.read.parquet(f"{data_dir}/documents.parquet"), graded(labels))
