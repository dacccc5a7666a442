"""Acceptance of arrived change files against the sender's manifest.

The sender announces for every change file how many changes it holds and a
checksum over them. Only files that arrived as announced may change the
customer master; the rows of all others wait in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.tables import read_table

SUMMED_COLUMNS = ["change_id", "seq", "op", "land", "NUMMER", "NAME", "PLZ", "ORT", "EMAIL", "UMSATZ"]


def check_files(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_name, expected, arrived, status) per arrived or announced file.

    A change that a file holds several times counts once. The checksum is the
    sum of the CRC-32 of each change's values joined by ';', null as nothing.
    """
    text = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SUMMED_COLUMNS])
    once = changes.groupBy("file_name", "change_id").agg(F.min(F.crc32(text.cast("binary"))).alias("_crc"))
    arrived = once.groupBy("file_name").agg(F.count(F.lit(1)).alias("arrived"), F.sum("_crc").alias("_sum"))
    both = arrived.join(manifest.select("file_name", F.col("changes").alias("expected"), "checksum"),
                        "file_name", "full_outer")
    n, expected = F.coalesce(F.col("arrived"), F.lit(0)), F.col("expected")
    status = (F.when(expected.isNull(), "unannounced")
              .when((n == 0) & (expected > 0), "missing")
              .when(n < expected, "incomplete")
              .when(n > expected, "excess")
              .when(F.coalesce(F.col("_sum"), F.lit(0)) != F.col("checksum"), "damaged")
              .otherwise("complete"))
    return both.select("file_name", "expected", n.cast("bigint").alias("arrived"), status.alias("status"))


def accepted_changes(changes: DataFrame, checked: DataFrame) -> DataFrame:
    """The rows of complete files: what may go on to the customer master."""
    return changes.join(checked.where(F.col("status") == "complete"), "file_name", "left_semi")


def write_checked(changes: DataFrame, checked: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Store the rows of complete files, and those of all others with their file's status."""
    accepted_changes(changes, checked).write.mode("overwrite").parquet(accepted_path)
    held = changes.join(checked.where(F.col("status") != "complete").select("file_name", "status"), "file_name")
    held.write.mode("overwrite").parquet(quarantine_path)


def change_file_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which change files arrived as the sender announced them."""
    return check_files(read_table(spark, data_dir, "change_records"), read_table(spark, data_dir, "change_manifest"))
