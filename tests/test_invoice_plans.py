"""Headers and lines lose their repeats before they meet, so facts are never dealt out anew."""

import re

from pyspark.sql import functions as F

from kontor.plans.invoice import build_invoice_facts
from kontor.plans.reports import invoice_facts_with_customers
from kontor.sources.tables import SCHEMAS, read_table


def shuffled_columns(df):
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def test_lines_without_number_are_paired_by_many_tasks(spark, small_dir):
    def rows(table, **values):
        names = [c.split(" ")[0] for c in SCHEMAS[table].split(", ")]
        made = spark.range(40).select(*[values.get(name, F.lit(None)).alias(name) for name in names])
        schema = spark.createDataFrame([], SCHEMAS[table]).schema
        return spark.createDataFrame(made.to(schema).collect(), schema)

    land, number = F.lit("F01"), F.col("id")
    # Invented rows: every second one repeats the one before it.
    headers = rows("invoice_headers", land=land, rec_no=number, AUF_ANLAGE=F.lit("2024/01/02"), AUFTRAG_NR=F.floor(number / 2).cast("string"))
    lines = rows("invoice_lines", land=land, rec_no=number, MENGE=F.floor(number / 2))
    rest = [read_table(spark, small_dir, name) for name in ("articles", "product_groups", "feed_lines")]
    facts = build_invoice_facts(headers, lines, *rest, legacy=True)
    assert facts.count() == facts.distinct().count() == 20 * 20
    assert facts.select(F.spark_partition_id()).distinct().count() > 1


def test_customers_join_headers_not_facts(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = shuffled_columns(invoice_facts_with_customers(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("BEZEICHNG" in columns for columns in shuffled)
    assert not any({"BEZEICHNG", "AUFTRAG_NR"} <= columns for columns in shuffled)
