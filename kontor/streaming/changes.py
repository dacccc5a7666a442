"""Keeping the customer master current from arriving change files.

``CustomerChangeStream`` reads change files with Structured Streaming and adds each
micro-batch to a ``ChangeLogTable``, so that a batch writes about as many rows as it has
changes. A row keeps the winning change's (seq, change_id), a delete marker and the
block flag of the first extract. The highest (seq, change_id) wins, and of one change
delivered several times the first delivery. Merging is therefore the same in any
order and however often a change comes: a late change with a lower seq never
overrides, a delete is remembered against older changes, and a replayed batch
replaces itself. Spark's checkpoint saves progress only after a batch is stored.

``ChangeFileSummaryStream`` keeps per-batch partial aggregates (one row per
file and change id), so the per-file statistics of the change records are
updated incrementally and merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.dedup import first_per_key
from kontor.plans.customers import APPLY_CUSTOMER_CHANGES_SQL, BASE_DAY, extract_of
from kontor.session import scratch_dir
from kontor.sources.changelog import ChangeLogTable
from kontor.sources.tables import SCHEMAS, read_table, stream_path

KEYS = ["land", "NUMMER"]
CHANGE_VALUES = ["NAME", "PLZ", "ORT", "EMAIL", "UMSATZ"]
STATE_SCHEMA = ("land STRING, NUMMER STRING, seq BIGINT, change_id BIGINT, arrived_at TIMESTAMP, file_name STRING, "
                "deleted BOOLEAN, NAME STRING, PLZ STRING, ORT STRING, EMAIL STRING, UMSATZ DECIMAL(12,2), "
                "in_base BOOLEAN, base_gesperrt BOOLEAN")
ORDER = ["seq", "change_id", "arrived_at", "file_name"]


def base_rows(base: DataFrame) -> DataFrame:
    """Table rows of the first extract: lowest rec_no per key, no change applied."""
    kept = first_per_key(base.select(*KEYS, "rec_no", *CHANGE_VALUES, "GESPERRT"), KEYS, ["rec_no"])
    return kept.select(
        *KEYS, F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("string").alias("file_name"),
        F.lit(False).alias("deleted"), *CHANGE_VALUES, F.lit(True).alias("in_base"), F.col("GESPERRT").alias("base_gesperrt"))


def change_rows(changes: DataFrame) -> DataFrame:
    """Table rows of raw change records."""
    return changes.select(*KEYS, *ORDER, (F.upper("op") == "D").alias("deleted"), *CHANGE_VALUES,
                          F.lit(False).alias("in_base"), F.lit(None).cast("boolean").alias("base_gesperrt"))


def merged_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the winning change, and what the first extract says of the key."""
    values = ["deleted", *CHANGE_VALUES]
    # The smallest wins; rows of the first extract have no seq and lose to any change.
    place = F.struct(F.col("seq").isNull(), -F.col("seq"), -F.col("change_id"), "arrived_at", "file_name", *values)
    best = rows.groupBy(*KEYS).agg(
        F.min_by(F.struct(*ORDER, *values), place).alias("best"),
        F.max("in_base").alias("in_base"), F.max("base_gesperrt").alias("base_gesperrt"))
    return best.select(*KEYS, "best.*", "in_base", "base_gesperrt")


class CustomerChangeStream:
    """Structured Streaming job applying change files to the customer master.

    ``compact_after`` is the number of waiting batches from which the job merges them itself; with a
    job of its own for ``table.compact()``, set it high.
    """

    def __init__(self, spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                 max_files_per_trigger: int = 50, ranges: int = 64, compact_after: int = 20):
        self.spark, self.landing, self.checkpoint = spark, landing, checkpoint
        self.max_files, self.compact_after = max_files_per_trigger, compact_after
        self.table = ChangeLogTable(spark, table_dir, STATE_SCHEMA, KEYS, merged_rows, ranges)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body."""
        self.table.add(change_rows(batch), batch_id)
        if len(self.table.waiting()) >= self.compact_after:
            self.table.compact()

    def run_available(self, base: DataFrame) -> None:
        """Process every change file that has landed and not been applied, then stop.

        ``base`` is loaded on the first run only.
        """
        self.table.create(base_rows(base))
        stream = (self.spark.readStream.schema(SCHEMAS["change_records"])
                  .option("maxFilesPerTrigger", self.max_files).parquet(self.landing))
        query = (stream.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The customer master as of now."""
        blocked = F.when(F.col("in_base"), F.col("base_gesperrt")).otherwise(F.lit(False))
        return self.table.rows().where(~F.col("deleted")).select(*KEYS, *CHANGE_VALUES, blocked.alias("GESPERRT"))


def stream_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last full extract, kept current from the change records read as a stream."""
    root = scratch_dir(spark, "change-stream")
    job = CustomerChangeStream(spark, stream_path(data_dir, "change_records"), f"{root}/table", f"{root}/checkpoint")
    job.run_available(extract_of(read_table(spark, data_dir, "customer_extracts"), BASE_DAY))
    return job.current()


STREAM_CUSTOMER_CHANGES_SQL = APPLY_CUSTOMER_CHANGES_SQL


def summarize_partials(per_id: DataFrame) -> DataFrame:
    """Merge (file_name, change_id) partial aggregates into the per-file summary.

    A change of file f counts as redelivered when some file holding the same
    change id has an earlier first arrival than f. This needs, per change id,
    the earliest first arrival among its files: one aggregate by change id and
    one join, both keyed by change id, never pairs of files.
    """
    per_id = per_id.groupBy("file_name", "change_id").agg(
        F.sum("_rows").alias("_rows"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.min("_min_seq").alias("_min_seq"), F.max("_max_seq").alias("_max_seq"))
    files = per_id.groupBy("file_name").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("changes"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"),
        F.min("_min_seq").alias("min_seq"), F.max("_max_seq").alias("max_seq"))
    file_first = files.select(F.col("file_name").alias("_f"), F.col("first_arrival").alias("_ff"))
    ids = per_id.select("file_name", "change_id").join(file_first, F.col("file_name") == F.col("_f")).select(
        "file_name", "change_id", "_ff")
    earliest = ids.groupBy("change_id").agg(F.min("_ff").alias("_earliest"))
    redelivered = ids.join(earliest, "change_id").where(F.col("_earliest") < F.col("_ff")).groupBy(
        "file_name").agg(F.count(F.lit(1)).alias("redelivered"))
    return files.join(redelivered, "file_name", "left").select(
        "file_name", F.col("rows").cast("bigint"), F.col("changes").cast("bigint"),
        F.coalesce(F.col("redelivered"), F.lit(0)).cast("bigint").alias("redelivered"),
        "first_arrival", "last_arrival", "min_seq", "max_seq")


class ChangeFileSummaryStream:
    """Incremental per-file summary of arriving change files.

    Each micro-batch stores its (file_name, change_id) partial aggregates in
    ``<store>/batch=<id>`` (rewritten on replay); ``summary()`` merges them.
    """

    def __init__(self, spark: SparkSession, landing: str, store: str, checkpoint: str):
        self.spark, self.landing, self.store, self.checkpoint = spark, landing, store, checkpoint

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        per_id = batch.groupBy("file_name", "change_id").agg(
            F.count(F.lit(1)).alias("_rows"), F.min("arrived_at").alias("_first"),
            F.max("arrived_at").alias("_last"), F.min("seq").alias("_min_seq"), F.max("seq").alias("_max_seq"))
        per_id.write.mode("overwrite").parquet(f"{self.store.rstrip('/')}/batch={batch_id}")

    def run_available(self) -> None:
        stream = self.spark.readStream.schema(SCHEMAS["change_records"]).parquet(self.landing)
        query = (stream.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def summary(self) -> DataFrame:
        return summarize_partials(self.spark.read.parquet(self.store).drop("batch"))


def change_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file statistics of the change records, read as a stream."""
    root = scratch_dir(spark, "change-files")
    job = ChangeFileSummaryStream(spark, stream_path(data_dir, "change_records"), f"{root}/store", f"{root}/checkpoint")
    job.run_available()
    return job.summary()


CHANGE_FILE_SUMMARY_SQL = """
WITH f AS (SELECT file_name, count(*) AS rows, count(DISTINCT change_id) AS changes, min(arrived_at) AS first_arrival,
                  max(arrived_at) AS last_arrival, min(seq) AS min_seq, max(seq) AS max_seq
           FROM change_records GROUP BY 1),
ids AS (SELECT DISTINCT c.file_name, c.change_id, f.first_arrival FROM change_records c JOIN f USING (file_name)),
r AS (SELECT a.file_name, count(DISTINCT a.change_id) AS redelivered FROM ids a
      WHERE EXISTS (SELECT 1 FROM ids b WHERE b.change_id = a.change_id AND b.first_arrival < a.first_arrival)
      GROUP BY 1)
SELECT f.file_name, f.rows, f.changes, coalesce(r.redelivered, 0) AS redelivered, f.first_arrival, f.last_arrival,
       f.min_seq, f.max_seq FROM f LEFT JOIN r USING (file_name)"""
