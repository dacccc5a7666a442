"""Shards of near-equal bytes by sampled splitters.

A size-weighted sample of keys gives the boundaries of many small ranges, so
that each holds about the same number of bytes. Their true sizes are then
counted, and every range that holds more than what is left of a shard is
subdivided at the row where the shard is full. Rows keep the order of
``doc_id`` throughout: shard 0 has the smallest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root

RECORD_BYTES = 8
SAMPLE_PER_RANGE = 16


def shard_by_bytes(docs: DataFrame, shards: int = 24, ranges: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard per row.

    ``size`` is the text's UTF-8 bytes plus 8. The bytes of two shards differ by
    about one record at most. Slots count from 0 within a shard without gaps.
    Null keys go last; rows with equal keys are ordered by their content.
    ``ranges`` (default: the session's shuffle partitions, at least two a shard)
    bounds what one task sorts. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranges = ranges or max(2 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("key"),
        (F.octet_length(F.coalesce("text", F.lit(""))) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")).checkpoint()

    # The rows with the smallest exponential draws at rate ``size`` are a sample
    # with chances in proportion to size. The draw comes from the row itself, so
    # a repeated task draws the same.
    draw = -F.log((F.pmod(F.xxhash64("key", "text_crc32"), F.lit(1 << 52)) + 0.5) / float(1 << 52)) / F.col("size")
    sample = [r["key"] for r in rows.select("key", draw.alias("draw")).orderBy("draw")
              .limit(ranges * SAMPLE_PER_RANGE).collect()]
    splitters = np.unique(np.sort(np.array(sample, dtype=np.int64))[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    placed = rows.withColumn("range", range_of("key"))
    # One row per range; their number is a parameter, not a matter of the data.
    filled = placed.groupBy("range").agg(F.sum("size").alias("bytes")).orderBy("range").collect()
    total = sum(r["bytes"] for r in filled)
    before, so_far = [], 0
    for r in filled:
        before.append((r["range"], so_far))
        so_far += r["bytes"]
    starts = spark.createDataFrame(before, "range int, before long")

    in_range = Window.partitionBy("range").orderBy("key", "size", "text_crc32")
    middle = F.col("before") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cut = (placed.join(F.broadcast(starts), "range")
           .withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
           .withColumn("local", F.row_number().over(
               Window.partitionBy("range", "shard").orderBy("key", "size", "text_crc32"))).checkpoint())
    # At most one row for each range and shard that meet.
    pieces = cut.groupBy("shard", "range").count().withColumn(
        "offset", F.coalesce(F.sum("count").over(
            Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return cut.join(F.broadcast(pieces.select("shard", "range", "offset")), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("local") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
