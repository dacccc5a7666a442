"""Exact duplicates by sorting whole texts.

Texts are equal when they are identical after each run of white space is
replaced by one space. Spark samples splitters and range-partitions the
normalised texts, sorts every range externally, and a window walks the sorted
rows: neighbours whose full texts are equal form a group whose smallest
``doc_id`` stays. Only built-in functions are used. Ranges are cut by the
beginnings of texts, so the sampled splitters that the driver sees are short.

Texts that fill a large part of the table would all fall into one range, so
the few most frequent beginnings are dealt over slices first. A sliced text gives
one group per slice, and these meet again by the digest of the text, as short
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Groups below HOT_ROWS fit any task; of the larger ones, at most MOST_HOT
# (each then holds more than 1/MOST_HOT of the table) are dealt over slices.
HOT_ROWS = 1000
MOST_HOT = 256
HEAD_CHARS = 200


def normalised(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _dealt(docs: DataFrame, slices: int, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` with the normalised text as _content, in ranges of (_head, _slice)."""
    # The beginning of a text only tells where its row goes; what is equal is
    # decided on whole texts.
    hint = F.xxhash64(normalised(F.substring("text", 1, HEAD_CHARS)))
    frequent = (docs.groupBy(hint.alias("hint")).count().where(F.col("count") >= HOT_ROWS)
                .orderBy(F.desc("count"), "hint").limit(MOST_HOT).collect())
    hot = [r["hint"] for r in frequent]
    piece = F.pmod(F.xxhash64("doc_id"), F.lit(slices)) + 1
    rows = docs.select(*columns, normalised(F.col("text")).alias("_content"),
                       (F.when(hint.isin(hot), piece).otherwise(0) if hot else F.lit(0)).cast("int").alias("_slice"))
    return rows.withColumn("_head", F.substring("_content", 1, HEAD_CHARS)).repartitionByRange("_head", "_slice")


EQUAL = ("_head", "_slice", "_content")


def content_groups(docs: DataFrame, slices: int = 64) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest ``doc_id`` of the rows with equal text (null
    only if all of them are null) and ``kept`` marks that row. Rows that repeat
    the smallest ``doc_id`` are all marked kept. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    walked = (_dealt(docs, slices, F.col("doc_id"))
              .select("doc_id", F.first("doc_id").over(Window.partitionBy(*EQUAL).orderBy(F.asc_nulls_last("doc_id"))).alias("smallest"),
                      F.sha2("_content", 256).alias("text_sha256"))
              .checkpoint())
    groups = walked.groupBy("text_sha256").agg(
        F.min("smallest").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return walked.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def first_copies(docs: DataFrame, slices: int = 64) -> DataFrame:
    """The rows of ``docs`` that stay: of each text the one with the smallest ``doc_id``, missing ids
    last. Of rows that repeat that id, one stays."""
    smallest_first = F.asc_nulls_last("_row.doc_id")
    firsts = (_dealt(docs, slices, F.struct(*docs.columns).alias("_row"))
              .withColumn("_nth", F.row_number().over(Window.partitionBy(*EQUAL).orderBy(smallest_first))).where("_nth = 1"))
    # A sliced text has left one row in each slice at most.
    sliced = (firsts.where("_slice > 0")
              .withColumn("_nth", F.row_number().over(Window.partitionBy("_content").orderBy(smallest_first))).where("_nth = 1"))
    return firsts.where("_slice = 0").union(sliced).select("_row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return content_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
