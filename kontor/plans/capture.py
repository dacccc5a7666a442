"""Row changes of a legacy table from its daily files, added to CSV.

Each day's copy of the legacy files lies in a folder named for the day, in the
place of a share: DAY/LAND/TABLE.dbf. Instead of converting the whole table
anew every day, only rows that are new, changed or gone since the land's file
before are added to the land's CSV. Replaying a land's lines up to a day gives
that day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.plans.conversion import load_typed_table
from kontor.plans.customers import ROW, changes_by_pair, kept_rows
from kontor.session import materialize
from kontor.sources.dbf import healthy_files
from kontor.sources.stored import _fs
from kontor.sources.tables import SCHEMAS

CUSTOMER_TABLE = "KUNDEN"
CSV_OPTIONS = {"header": True, "sep": ";", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
LOG_SCHEMA = "land STRING, old_day DATE, new_day DATE"


def _pending(files: DataFrame, log_dir: str) -> DataFrame:
    """(land, old_day, new_day, again) of every file to take in; old_day is the land's file before.

    These are new files, and those that follow a file which could not be read when they were
    taken in: the log names the file that each was compared with.
    """
    spark = files.sparkSession
    by_day = Window.partitionBy("land").orderBy("new_day")
    listed = files.select("land", F.to_date("share").alias("new_day"))
    pairs = listed.select("land", F.lag("new_day").over(by_day).alias("old_day"), "new_day")
    fs, root, _ = _fs(spark, log_dir)
    known = spark.read.schema(LOG_SCHEMA).parquet(log_dir) if fs.exists(root) else spark.createDataFrame([], LOG_SCHEMA)
    compared = known.groupBy("land", "new_day").agg(F.collect_set(F.struct("old_day")).alias("with"))
    pairs = pairs.join(compared, ["land", "new_day"], "left").where(
        ~F.coalesce(F.array_contains("with", F.struct("old_day")), F.lit(False)))
    return materialize(pairs.select("land", "old_day", "new_day", F.col("with").isNotNull().alias("again")), "pending-days")


def capture_changes(files: DataFrame, csv_dir: str, log_dir: str) -> DataFrame:
    """Add the row changes of all files that are not in the log yet; returns all changes.

    A land's CSV is a folder that only gains files, one part a day. A day
    enters the log once its part is stored; a run that stopped before that
    replaces the part, so no change is lost or repeated. Files that can't be
    read are left for a later run, which then also compares the day after with them.
    """
    spark = files.sparkSession
    files = healthy_files(files.where(F.col("table_name") == CUSTOMER_TABLE))
    pending = _pending(files, log_dir)
    days = pending.select("land", F.explode(F.array("old_day", "new_day")).alias("_day")).distinct()
    needed = files.join(days.withColumn("share", F.col("_day").cast("string")), ["land", "share"], "left_semi")
    if not pending.isEmpty():
        rows = load_typed_table(needed, CUSTOMER_TABLE).withColumn("extract_day", F.to_date("share"))
        changes = changes_by_pair(kept_rows(rows), pending, on=["land"])
        # Where a day is taken in again, a row without an operation replaces its part even if no row changed.
        taken = pending.where("again").select("land", F.col("new_day").alias("extract_day"))
        (changes.unionByName(taken, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
         .partitionBy("land", "extract_day").csv(csv_dir))
        pending.drop("again").write.mode("append").parquet(log_dir)
    return read_changes(spark, csv_dir)


def read_changes(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All changes in the lands' CSV files."""
    types = dict(c.split(" ", 1) for c in SCHEMAS["customer_extracts"].split(", "))
    stored = ["op", *[c for c in ROW if c != "land"]]
    schema = ", ".join(f"{c} {types.get(c, 'STRING')}" for c in [*stored, "land", "extract_day"])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).option("mode", "FAILFAST")
            .csv(csv_dir).where("op is not null").select("extract_day", "op", *ROW))
