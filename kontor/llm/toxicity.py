"""Toxicity by weak supervision.

Many simple voters look at a text: each word of a lexicon of insults is one, and
so is each word stem that is found to mark toxic texts among labelled rows. A
generative label model estimates from their votes alone how often each voter
speaks up on toxic and on clean texts, and how strongly voters repeat each
other; together these give every sampled text a chance of being toxic. A linear
classifier over hashed words and stems is trained on those chances, so it also
scores texts on which no voter speaks. It alone scores the documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.labelled import labelled_sample
from kontor.session import ship_package

# Insults that vote for toxic wherever they occur as a word.
LEXICON = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "scum", "trash", "clown", "disgusting",
           "dumb", "imbecile", "filth", "vermin", "bastard", "crap", "bitch", "asshole", "retard", "freak")
STEM = 4
BUCKETS = 1 << 20
WORD = re.compile(r"[^\W\d_]+")
# A stem votes if this many labelled texts have it and this share of them is toxic.
LEAST_TEXTS, LEAST_SHARE, MOST_STEMS = 5, 0.95, 200
ROUNDS, SILENT_CHANCE, CORRELATED = 50, 0.02, 0.3
SPARSITY, STEPS = 2e-4, 150
MOST_WORDS = 1_000_000


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def terms(text: str | None) -> np.ndarray:
    """Buckets of the distinct words and stems of a text."""
    words = set(WORD.findall((text or "").lower()))
    stems = {w[:STEM] + "*" for w in words if len(w) >= STEM}
    return np.unique(np.fromiter(map(bucket, words | stems), np.int32, len(words) + len(stems)))


def choose_stems(held: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets that mark toxic texts among labelled rows, the clearest first."""
    texts = np.bincount(held, minlength=BUCKETS)
    bad = np.bincount(held, weights=toxic[row], minlength=BUCKETS)
    found = np.flatnonzero((texts >= LEAST_TEXTS) & (bad >= LEAST_SHARE * texts))
    return found[np.argsort(-bad[found], kind="stable")][:MOST_STEMS]


def label_model(votes: np.ndarray) -> np.ndarray:
    """Chance of being toxic for each row of ``votes`` (texts by voters, 1 where a
    voter speaks up), without labels.

    Expectation maximisation over two classes gives each voter's rates. A voter
    that says nothing abstains, as one for another language must; a text on
    which all of them abstain keeps a small fixed chance, which anchors the
    clean class. Voters that still agree within a class are correlated: where
    several of them speak up together, they share one vote.
    """
    n, voters = votes.shape
    silent = ~votes.any(axis=1)
    chance = np.where(silent, SILENT_CHANCE, 0.95)
    repeats = np.ones_like(votes)
    for step in range(ROUNDS):
        total = np.array([1 - chance.mean(), chance.mean()]).clip(1e-4)
        rate = np.stack([((1 - chance) @ votes + 0.01) / (n * total[0] + 1),
                         (chance @ votes + 0.01) / (n * total[1] + 1)]).clip(1e-6, 1 - 1e-6)
        if step == ROUNDS // 2:
            spread = votes - chance[:, None] * rate[1] - (1 - chance)[:, None] * rate[0]
            scale = np.sqrt((spread**2).mean(axis=0)).clip(1e-6)
            together = (spread.T @ spread) / n / np.outer(scale, scale) > CORRELATED
            repeats = np.maximum(votes @ together, 1)
        odds = np.log(total[1] / total[0]) + (votes / repeats) @ np.log(rate[1] / rate[0])
        chance = np.where(silent, SILENT_CHANCE, 1 / (1 + np.exp(-odds.clip(-40, 40))))
    return chance


def fit(held: np.ndarray, row: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, float]:
    """Sparse weights per bucket and intercept of a logistic classifier on soft
    labels, by accelerated proximal gradient steps."""
    n = len(chance)
    known, column = np.unique(held, return_inverse=True)
    often = np.bincount(column) >= LEAST_TEXTS
    keep = often[column]
    known, column, row = known[often], (np.cumsum(often) - 1)[column[keep]], row[keep]
    w, ahead, t = np.zeros(len(known) + 1), np.zeros(len(known) + 1), 1.0
    w[-1] = ahead[-1] = np.log((chance.mean() + 1e-3) / (1 - chance.mean() + 1e-3))
    # Common terms get shorter steps: each step is scaled by how often its term occurs.
    seen = np.bincount(column, minlength=len(known)) / n
    step = np.append(1 / (seen * 4 + 0.02), 1.0)
    for _ in range(STEPS):
        odds = np.bincount(row, weights=ahead[column], minlength=n) + ahead[-1]
        wrong = (1 / (1 + np.exp(-odds.clip(-40, 40))) - chance) / n
        moved = ahead - step * np.append(np.bincount(column, weights=wrong[row], minlength=len(known)), wrong.sum())
        new = np.append(np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step[:-1] * SPARSITY, 0), moved[-1])
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        if (ahead - new) @ (new - w) > 0:  # it went past the minimum: begin a new run
            t_new = 1.0
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    weights = np.zeros(BUCKETS)
    weights[known] = w[:-1]
    return weights, float(w[-1])


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of the ids, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    Learns from at most ``most_rows`` rows of ``labels`` that are not held out.
    The score depends on the text alone; null and empty texts get that of a text
    without words. Without labels the lexicon votes alone; without any document
    to learn from, all scores are 0.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [terms(t.as_py()).tobytes() for t in b["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), b["toxic"].cast(pa.int32())], ["x", "toxic"])

    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = labelled_sample(docs, known, most_rows).mapInArrow(describe, "x binary, toxic int").toArrow()
    weights, base = np.zeros(BUCKETS), -40.0
    if len(sample):
        each = [np.frombuffer(x, np.int32) for x in sample["x"].to_pylist()]
        held, row = np.concatenate(each), np.repeat(np.arange(len(each)), [len(e) for e in each])
        voters = np.unique(np.append(choose_stems(held, row, sample["toxic"].to_numpy()), [bucket(w) for w in LEXICON]))
        votes = np.zeros((len(each), len(voters)))
        speaks = np.isin(held, voters)
        votes[row[speaks], np.searchsorted(voters, held[speaks])] = 1
        weights, base = fit(held, row, label_model(votes))
    marks = {int(i): float(weights[i]) for i in np.flatnonzero(weights)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value: dict[str, tuple[int, int]] = {}  # word: the buckets of it and its stem, where they weigh anything
        for b in batches:
            odds = np.empty(b.num_rows)
            for i, text in enumerate(b["text"]):
                words = set(WORD.findall((text.as_py() or "").lower()))
                if len(value) > MOST_WORDS:
                    value.clear()
                for w in words.difference(value):
                    both = {bucket(w), bucket(w[:STEM] + "*")} if len(w) >= STEM else {bucket(w)}
                    value[w] = tuple(both & marks.keys())
                odds[i] = base + sum(marks[f] for f in {f for w in words for f in value[w]})
            scores = 1 / (1 + np.exp(-odds.clip(-40, 40)))
            yield pa.RecordBatch.from_arrays([b["doc_id"].cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))
