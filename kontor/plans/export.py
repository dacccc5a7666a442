"""Publishing the fact table as legacy CSV, and the CSV round trip of headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.sequence import number_rows
from kontor.plans.invoice import FACT_COLUMNS, INVOICE_CTES_SQL, invoice_facts
from kontor.session import scratch_dir
from kontor.sources.csv850 import csv_line, header_line, publish_per_group, read_csv, write_csv
from kontor.sources.tables import SCHEMAS, read_table

EXPORT_COLUMNS = [c for c in FACT_COLUMNS if c != "land"]


def export_lines(facts: DataFrame) -> DataFrame:
    """(land, line_no, text) of the per-land CSV files.

    Line 1 is the header; data lines are numbered from 2 in any order.
    """
    data = facts.select("land", csv_line(EXPORT_COLUMNS).alias("text"))
    numbered = number_rows(data, "land", name="line_no", start=2)
    first = numbered.where(F.col("line_no") == 2)
    header = first.select("land", F.lit(1).cast("bigint").alias("line_no"),
                          F.lit(header_line(EXPORT_COLUMNS)).alias("text"))
    return header.unionByName(numbered)


def invoice_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the per-land semicolon code-page-850 export of the fact table."""
    return export_lines(invoice_facts(spark, data_dir))


def publish_invoice_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the export: one file per land, replacing only lands that encode."""
    return publish_per_group(invoice_export_csv(spark, data_dir), out_dir)


HEADER_TEXT_SCHEMA = T.StructType([
    T.StructField(f.split()[0], T.LongType() if f.split()[0] == "rec_no" else T.StringType())
    for f in SCHEMAS["invoice_headers"].split(", ")
])


def csv_roundtrip_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice headers written as code-page-850 CSV and read back.

    The files go to a fresh folder under the session's shared checkpoint
    folder; reading them back is the result.
    """
    path = scratch_dir(spark, "headers-csv") + "/headers"
    write_csv(read_table(spark, data_dir, "invoice_headers"), path)
    return read_csv(spark, path, HEADER_TEXT_SCHEMA)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

def _field_sql(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return (f"coalesce(CASE WHEN regexp_matches({t}, '[;\"\\r\\n]') "
            f"THEN '\"' || replace({t}, '\"', '\"\"') || '\"' ELSE {t} END, '')")


INVOICE_EXPORT_TEXT_SQL = INVOICE_CTES_SQL + f"""
SELECT land, '{header_line(EXPORT_COLUMNS)}' AS text FROM (SELECT DISTINCT land FROM facts)
UNION ALL
SELECT land, {" || ';' || ".join(_field_sql(c) for c in EXPORT_COLUMNS)} AS text FROM facts"""

CSV_ROUNDTRIP_HEADERS_SQL = """
SELECT land, rec_no, nullif(RECH_NR, '') AS RECH_NR, nullif(AUF_ANLAGE, '') AS AUF_ANLAGE,
       nullif(VERWEIS, '') AS VERWEIS, nullif(AUFTRAG_NR, '') AS AUFTRAG_NR, nullif(HERKUNFT, '') AS HERKUNFT,
       nullif(TYP, '') AS TYP, nullif(DATUM, '') AS DATUM, nullif(MEDIACODE, '') AS MEDIACODE
FROM invoice_headers"""
