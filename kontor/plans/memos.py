"""Notes of the legacy tables' memo files.

A memo field of a DBF record holds only a block number; the note itself lies
in the memo file beside the table, from that 512-byte block up to the byte
0x1A. Conversion to CSV keeps just the number, so the notes are recovered here.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.dbf import field_text, is_dbf_path, live_records, record_chunks
from kontor.sources.tables import read_table

BLOCK_BYTES = 512
NOTE_END = b"\x1a"
EXTENSION_LENGTH = len(".dbf")


def _stem(path: F.Column) -> F.Column:
    """The path without its three-letter extension."""
    return F.substr(path, F.lit(1), F.length(path) - EXTENSION_LENGTH)


def memo_fields(files: DataFrame) -> DataFrame:
    """(path, rec_no, field, value) of every filled memo field."""
    chunks = record_chunks(files.where(is_dbf_path(F.col("path"))), [])
    chunks = chunks.withColumn("fields", F.filter("fields", lambda f: f["type"] == "M")).where(F.size("fields") > 0)
    rows = live_records(chunks, []).select("path", "rec_no", "rec", F.explode("fields").alias("f"))
    return rows.select("path", "rec_no", F.col("f.field").alias("field"),
                       field_text(F.col("rec"), F.col("f")).alias("value")).where(F.col("value").isNotNull())


def _cut_notes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The notes that start at the wanted blocks, one frame per memo file."""
    for frame in frames:
        for path, content, blocks in zip(frame["memo"], frame["content"], frame["blocks"]):
            texts = []
            for block in blocks:
                start = BLOCK_BYTES * int(block)
                end = content.find(NOTE_END, start)
                texts.append(content[start:end if end >= 0 else len(content)].decode("cp850"))
            yield pd.DataFrame({"memo": path, "block": blocks, "text": texts})


def memo_notes(files: DataFrame, memo_files: DataFrame) -> DataFrame:
    """One row per filled memo field with its note, or why there is none.

    Memo contents are read once per file and never travel with the records:
    only the wanted block numbers, at most one per block of a file, go to them.
    """
    memos = memo_files.where(F.lower("path").endswith(".dbt"))
    sizes = memos.groupBy(_stem(F.col("path")).alias("stem")).agg(
        F.min(F.struct(F.col("path").alias("memo"), F.length("content").alias("bytes"))).alias("m"))
    fields = memo_fields(files).withColumns({
        "stem": _stem(F.col("path")),
        "block": F.when(F.col("value").rlike(r"^[0-9]+\z"), F.col("value").try_cast("bigint")),
    })
    block = F.col("block")
    # Compared by division: the product could leave the range of the number.
    outside = block.isNull() | (block == 0) | (block >= F.ceil(F.col("m.bytes") / BLOCK_BYTES))
    placed = fields.join(sizes, "stem", "left").select(
        "path", "rec_no", "field", "block", F.col("m.memo").alias("memo"),
        F.when(F.col("m").isNull(), "no_file").when(outside, "bad_block").otherwise("ok").alias("status"))
    wanted = placed.where(F.col("status") == "ok").groupBy("memo").agg(F.collect_set("block").alias("blocks"))
    notes = (memos.withColumnRenamed("path", "memo").join(wanted, "memo").select("memo", "content", "blocks")
             .mapInPandas(_cut_notes, "memo string, block bigint, text string"))
    found = placed.withColumn("_at", F.when(F.col("status") == "ok", F.col("block")))
    notes = notes.withColumnRenamed("block", "_at")
    return found.join(notes, ["memo", "_at"], "left").select("path", "rec_no", "field", "block", "status", "text")


def legacy_memo_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes behind all memo fields of the legacy tables."""
    return memo_notes(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "memo_files"))
