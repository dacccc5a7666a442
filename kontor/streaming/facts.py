"""The invoice fact table, kept current as headers and lines arrive.

A line may come long before or after its header, so neither is ever given up:
each batch first stores its headers and lines as they are, as Parquet beside the
stream's progress. It then pairs the stored rows of the invoices it has touched and adds
the facts that have a header or a line seen for the first time in this batch. Rows delivered
again are no new ones and so add nothing. Every batch has folders of its own, and
counts as done once its facts are stored; a batch that runs again replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.joins import ROW_OVERHEAD_BYTES, broadcast_threshold, broadcast_within
from kontor.plans.invoice import (
    FACT_COLUMNS,
    clean_lines,
    dimension_byte_bound,
    fact_headers,
    product_dimension,
    with_products,
)
from kontor.session import materialize, scratch_dir
from kontor.sources.tables import read_table, stream_table

INVOICE = ["land", "RECHNUNG"]


def _add_batch(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Store a batch's rows; only the folders of the same batch are replaced."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", *parts).parquet(path))


def _touched(stored: DataFrame, batch: int) -> DataFrame:
    """The stored rows of the batch's invoices, or all rows where these are too many to broadcast."""
    invoices = stored.where(F.col("batch") == batch).select(*INVOICE).distinct()
    size = invoices.agg(F.sum(F.octet_length("land") + F.octet_length("RECHNUNG") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return stored.join(F.broadcast(invoices), INVOICE, "left_semi") if size <= broadcast_threshold(stored) else stored


def append_new_facts(headers: DataFrame, lines: DataFrame, articles: DataFrame, product_groups: DataFrame,
                     feed_lines: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Add the facts of all headers and lines that arrived since the last run, then stop.

    ``headers`` and ``lines`` are streams; the other inputs are complete. Runs
    that share ``checkpoint`` continue each other. Returns the stored table.
    """
    spark = headers.sparkSession
    # Every batch looks articles up; they are prepared once a run.
    products = materialize(product_dimension(feed_lines, articles, product_groups), "products")
    products = broadcast_within(products, dimension_byte_bound(feed_lines, articles, product_groups))
    heads = fact_headers(headers).drop("rec_no").withColumnRenamed("RECH_NR", "RECHNUNG")
    items = clean_lines(lines).drop("rec_no")
    # Rows without an invoice number match nothing, so they need not wait.
    arriving = heads.withColumn("kind", F.lit("header")).unionByName(
        items.withColumn("kind", F.lit("line")), allowMissingColumns=True).where(F.col("RECHNUNG").isNotNull())
    arrived = f"{checkpoint}/arrived"

    def add(rows: DataFrame, batch: int) -> None:
        _add_batch(rows.withColumn("batch", F.lit(batch)), arrived, ["kind"])
        stored = rows.sparkSession.read.schema(f"{rows_schema}, batch BIGINT").parquet(arrived).where(F.col("batch") <= batch)
        if batch:
            stored = _touched(stored, batch)

        def first_seen(kind: str, columns: list[str]) -> DataFrame:
            """Distinct rows with the batch that brought them first."""
            return stored.where(F.col("kind") == kind).repartition(*INVOICE).groupBy(*columns).agg(F.min("batch").alias(kind))

        pairs = first_seen("line", items.columns).join(first_seen("header", heads.columns), INVOICE)
        new = with_products(pairs.where(F.greatest("line", "header") == batch), products)
        _add_batch(new.select(*FACT_COLUMNS, F.lit(batch).alias("batch")), table_dir, ["land"])

    rows_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in arriving.schema.fields)
    query = (arriving.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    types = {f.name: f.dataType.simpleString() for f in [*arriving.schema.fields, *products.schema.fields]}
    return spark.read.schema(", ".join(f"`{name}` {types[name]}" for name in FACT_COLUMNS)).parquet(table_dir).select(*FACT_COLUMNS)


def stream_invoice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice fact table, built from headers and lines read as streams."""
    root = scratch_dir(spark, "fact-stream")
    return append_new_facts(
        stream_table(spark, data_dir, "invoice_headers"), stream_table(spark, data_dir, "invoice_lines"),
        *[read_table(spark, data_dir, name) for name in ("articles", "product_groups", "feed_lines")],
        f"{root}/facts", f"{root}/checkpoint")
