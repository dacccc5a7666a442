"""Near-duplicate detection on token sets with MinHash banding.

Each distinct token set gets ``bands * rows`` MinHash values (``xxhash64`` of
token and seed, minimum over the set). A band's ``rows`` values are hashed
into one bucket key; two sets become candidates when they share a bucket in
any band. With Jaccard similarity J the chance to share a band is J^rows, so
a pair is missed with probability (1 - J^rows)^bands: about 1.2% at J = 0.8
with the defaults, while pairs below J = 0.45 rarely become candidates.
Candidates are then checked exactly.

Identical token sets are collapsed before hashing, so a description shared by
many items costs one MinHash row; their pairs (similarity 1) are expanded
only at the end, where they are part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS, ROWS = 24, 8


def token_set(text: F.Column) -> F.Column:
    """Lower-cased tokens split on every non-letter, non-digit character, as a sorted set."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: t != "")))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_pairs(items: DataFrame, id_col: str, tokens_col: str, threshold: float,
                  bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (a, b) of item ids, a < b, whose token sets have Jaccard >= threshold.

    Output columns: a, b, similarity. Items with empty token sets are ignored.
    """
    it = items.select(F.col(id_col).alias("_id"), F.col(tokens_col).alias("_t")).where(F.size("_t") > 0)
    it = it.withColumn("_set", F.sha2(F.array_join("_t", " "), 256))
    sets = it.select("_set", "_t").dropDuplicates(["_set"])

    n = bands * rows
    mins = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.array_min(F.transform("_t", lambda t: F.xxhash64(t, i))))
    banded = sets.select("_set", "_t", mins.alias("_mh")).select(
        "_set", "_t", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                               lambda j: F.xxhash64(F.slice("_mh", j * rows + 1, rows)))
                                   ).alias("_band", "_key"))
    left = banded.select(F.col("_set").alias("s1"), "_band", "_key")
    right = banded.select(F.col("_set").alias("s2"), "_band", "_key")
    cand = left.join(right, ["_band", "_key"]).where(F.col("s1") < F.col("s2")).select("s1", "s2").distinct()

    t1 = sets.select(F.col("_set").alias("s1"), F.col("_t").alias("t1"))
    t2 = sets.select(F.col("_set").alias("s2"), F.col("_t").alias("t2"))
    scored = cand.join(t1, "s1").join(t2, "s2").withColumn("similarity", jaccard(F.col("t1"), F.col("t2")))
    set_pairs = scored.where(F.col("similarity") >= threshold).select("s1", "s2", "similarity")

    m1 = it.select(F.col("_set").alias("s1"), F.col("_id").alias("i1"))
    m2 = it.select(F.col("_set").alias("s2"), F.col("_id").alias("i2"))
    across = set_pairs.join(m1, "s1").join(m2, "s2").select("i1", "i2", "similarity")
    within = (it.select(F.col("_set"), F.col("_id").alias("i1"))
              .join(it.select(F.col("_set"), F.col("_id").alias("i2")), "_set")
              .where(F.col("i1") < F.col("i2")).select("i1", "i2", F.lit(1.0).alias("similarity")))
    both = across.unionByName(within)
    return both.select(F.least("i1", "i2").alias("a"), F.greatest("i1", "i2").alias("b"), "similarity")
