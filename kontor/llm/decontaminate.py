"""Benchmark passages in training documents, by spaced seeds.

A seed is the hash of the tokens that a fixed mask selects from a short window;
the positions it skips may hold any token, so a changed word breaks few seeds.
Seeds of the benchmark and of the documents are joined, and each hit lays the
benchmark item beside the document: the best stretch around the hit, with a
point for every equal token and a fine for every other, decides whether the
passage was copied. Items too short for a mask are found by the hash of all their
tokens. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.labelled import digest

# Tokens that count (1) in a window. Any stretch that reaches LEAST_SCORE, however its
# changed words lie, holds a window that one of these masks finds.
MASKS = ("111101", "10110011")
LEAST_SCORE = 10
# Items of fewer tokens fit no mask and are looked up whole.
SHORTEST = min(map(len, MASKS))
FINE = 2
# Up to this many seeds or items (under 100 bytes and a few KB each), the benchmark is sent to all tasks; beyond it the
# join shuffles.
BROADCAST_SEEDS, BROADCAST_ITEMS = 500_000, 20_000


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _seeds(texts: DataFrame, words: str, masks: list[str]) -> DataFrame:
    """``texts`` with a row for every ``seed`` of the token array ``words`` and the
    ``position`` where its window begins."""
    kept = texts.columns
    # Tokens are hashed once; windows then combine numbers, in generated code.
    codes = texts.withColumn("codes", F.transform(words, lambda w: F.xxhash64(w)))
    placed = codes.select(*kept, "codes", F.posexplode("codes").alias("position", "code"))

    def seed(mask: str) -> Column:
        chosen = [F.get("codes", F.col("position") + k) for k, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col("position") + len(mask) <= F.size("codes"), F.xxhash64(F.lit(mask), *chosen))

    return placed.select(*kept, "position", F.explode(F.array(*map(seed, masks))).alias("seed")).where("seed is not null")


def _score(pairs: Column) -> Column:
    """Most points of any stretch of token pairs."""
    start = F.struct(F.lit(0).alias("here"), F.lit(0).alias("best"))

    def step(acc: Column, pair: Column) -> Column:
        here = F.greatest(acc["here"] + F.when(pair, 1).otherwise(-FINE), F.lit(0))
        return F.struct(here.alias("here"), F.greatest(acc["best"], here).alias("best"))

    return F.aggregate(pairs, start, step, lambda acc: acc["best"])


def leaked_texts(docs: DataFrame, benchmark: DataFrame, least_score: int = LEAST_SCORE) -> DataFrame:
    """(text_sha256, item_sha256, score, whole) of every benchmark text that a document's text repeats.

    Texts go by their digest, so missing and repeated ids do no harm. ``score`` is the number of equal
    tokens less twice the number of different ones, in the best stretch at one alignment;
    pairs reach ``least_score``, and from LEAST_SCORE on none is missed. An item with fewer
    tokens than ``least_score`` is reported where it stands unchanged, with its length as
    score: a one-word item in every document that has the word. ``whole`` tells that the item makes up
    the whole document.
    """
    items = benchmark.select(digest(F.col("text")).alias("item"), tokens(F.col("text")).alias("item_words")).dropDuplicates(["item"])
    sized = items.withColumn("n", F.size("item_words"))
    short = sized.where(F.col("n").between(1, SHORTEST - 1))
    whole = ["1" * r["n"] for r in short.select("n").distinct().orderBy("n").collect()]
    seeds = _seeds(sized.where(F.col("n") >= SHORTEST), "item_words", list(MASKS))
    for mask in whole:
        seeds = seeds.union(_seeds(short.where(F.col("n") == len(mask)), "item_words", [mask]))
    seeds = seeds.select("item", "n", F.col("seed").alias("item_seed"), F.col("position").alias("item_position")).distinct()
    if seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    start = F.col("position") - F.col("item_position")
    hits = (_seeds(docs.select("text", tokens(F.col("text")).alias("words")), "words", [*MASKS, *whole])
            .join(seeds, F.col("seed") == F.col("item_seed"))
            .select(digest(F.col("text")).alias("doc"), "item", start.alias("start"), F.size("words").alias("of"),
                    F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("beside")))
    placed = hits.groupBy("doc", "item", "start").agg(F.first("beside").alias("beside"), F.first("of").alias("of"))
    if items.limit(BROADCAST_ITEMS + 1).count() <= BROADCAST_ITEMS:
        items = F.broadcast(items)
    first = F.greatest(-F.col("start"), F.lit(0)) + 1
    pairs = F.zip_with("beside", F.slice("item_words", first, F.greatest(F.size("beside"), F.lit(0))),
                       lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (placed.join(items, "item").select("doc", "item", "of", F.size("item_words").alias("n"), _score(pairs).alias("score"))
            .where(F.col("score") >= F.least(F.lit(least_score), F.col("n")))
            .groupBy(F.col("doc").alias("text_sha256"), F.col("item").alias("item_sha256"))
            .agg(F.max("score").alias("score"), F.max(F.col("score") == F.col("of")).alias("whole")))


def leaks(docs: DataFrame, benchmark: DataFrame, least_score: int = LEAST_SCORE) -> DataFrame:
    """doc_id, item_id and score of every benchmark item that a document repeats (see ``leaked_texts``).

    Each row of ``docs`` stands for itself, whatever its id, and so does each benchmark row. Items and
    documents without tokens match nothing, and a document without leaks has no row.
    """
    found = leaked_texts(docs, benchmark, least_score)
    named = docs.select("doc_id", digest(F.col("text")).alias("text_sha256"))
    items = benchmark.select("item_id", digest(F.col("text")).alias("item_sha256"))
    return named.join(found, "text_sha256").join(items, "item_sha256").select("doc_id", "item_id", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items repeated in any document."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
