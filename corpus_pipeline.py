"""From raw documents to packed training sequences.

Poor documents go first, then exact copies, near copies and documents that
repeat benchmark items; what is left is packed. Every stage reads what the one
before it kept, stored as Parquet, so a stage can be run again on its own. Stages decide
by a document's text, so missing and repeated ids do no harm; among copies, the
smallest ``doc_id`` stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import content_sort, decontaminate, packing, ratings, simhash
from kontor.llm.labelled import digest
from kontor.session import scratch_dir


def _without(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` but for those whose text has its digest in ``texts``."""
    named = docs.select(F.struct(*docs.columns).alias("row"), digest(F.col("text")).alias("text_sha256"))
    return named.join(texts.select("text_sha256").distinct(), "text_sha256", "left_anti").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    above = ratings.chances(docs, ratings.graded(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.where(ratings.accepted(above(F.col("text"))))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each text."""
    return content_sort.first_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate component."""
    return _without(docs, simhash.later_near_copies(docs, shingle=4, distance=4))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item. Very short items stand in many clean documents, so these only
    count where nothing else is in the document."""
    found = decontaminate.leaked_texts(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where(F.col("whole") | (F.col("score") >= decontaminate.LEAST_SCORE)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all remaining documents in training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_near_copy),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the last one's result."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
