"""Ordered operators that stay parallel inside a hot group.

A window partitioned by a group key puts each group into one task. When one
group holds a third of all rows (a whole land, the cash-sale customer) that
task becomes the job. ``with_previous`` therefore has Spark range-partition
the rows by the full sort key and stores each row with the number of its
range. Windows then run per range, and results are stitched across ranges
through a table with one row per range. As the ranges are stored, a stage that
runs again can't disagree with another about where a row went.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.joins import broadcast_within
from kontor.session import materialize, scratch_dir

# Generous size of one file's row in the table of line offsets: its path and two numbers.
FILE_ROW_BYTES = 1024


def with_previous(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  carry_cols: Sequence[str], prefix: str = "prev_", ranges: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each carry column: its value on the previous row of
    the same group in ascending (group, order) order, null on a group's first
    row. Rows should be unique in (group, order) for a deterministic result."""
    group_cols, order_cols, carry_cols = list(group_cols), list(order_cols), list(carry_cols)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = group_cols + order_cols
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_range", F.spark_partition_id())
    stored = materialize(ranged, "ranges")
    # Partitioned by range alone, the rows serve both the window and the join.
    inside = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    walked = stored.repartition(n, "_range").withColumns({prefix + c: F.lag(c).over(inside) for c in carry_cols})

    # First row of every range, and the last row of the range before it.
    tail_cols = list(dict.fromkeys(sort_cols + carry_cols))
    ends = stored.groupBy("_range").agg(
        F.max(F.struct(*[F.col(c) for c in tail_cols])).alias("_tail"),
        F.min(F.struct(*[F.col(c) for c in sort_cols])).alias("_head"))
    starts = ends.select("_range", "_head", F.lag("_tail").over(Window.orderBy("_range")).alias("_prev_tail"))

    joined = walked.join(starts, "_range")
    patch = F.col("_prev_tail").isNotNull()
    for c in sort_cols:
        patch = patch & F.col(c).eqNullSafe(F.col("_head").getField(c))
    for g in group_cols:
        patch = patch & F.col(g).eqNullSafe(F.col("_prev_tail").getField(g))
    fixed = {prefix + c: F.when(patch, F.col("_prev_tail").getField(c)).otherwise(F.col(prefix + c))
             for c in carry_cols}
    return joined.withColumns(fixed).select(*df.columns, *[prefix + c for c in carry_cols])


def number_rows(df: DataFrame, group_col: str, name: str = "row_no", start: int = 1) -> DataFrame:
    """Number the rows of each group ``start``, ``start + 1``, ... in any order.

    Rows are stored with every group in files of its own. A row's number is its
    position in its file after the rows of the group's earlier files, so
    nothing is sorted and no group passes through one task.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "numbered") + "/data"
    df.write.partitionBy(group_col).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    rows = stored.select(*df.columns, F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_at"))
    earlier = Window.partitionBy(group_col).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(group_col, "_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    files = broadcast_within(files, FILE_ROW_BYTES * len(stored.inputFiles()))
    return rows.join(files, "_file").select(*df.columns, (F.col("_before") + F.col("_at") + start).alias(name))
