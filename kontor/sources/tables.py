"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema means no inference pass over the data and no
surprise types: identifiers stay text, money stays decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "invoice_headers": (
        "land STRING, rec_no BIGINT, RECH_NR STRING, AUF_ANLAGE STRING, VERWEIS STRING, "
        "AUFTRAG_NR STRING, HERKUNFT STRING, TYP STRING, DATUM STRING, MEDIACODE STRING"
    ),
    "invoice_lines": (
        "land STRING, rec_no BIGINT, RECHNUNG STRING, ART_NR STRING, MENGE BIGINT, "
        "PREIS DECIMAL(12,2), PROJEKT STRING, GROESSE STRING, FARBE STRING, MWST DECIMAL(4,2), "
        "EK DECIMAL(12,2), BEZEICHNG STRING, RETOUREGRD STRING, RETOUREART STRING, "
        "RECH_ART STRING, RABATT DECIMAL(4,2)"
    ),
    "articles": "rec_no BIGINT, NUMMER STRING, WARENGR STRING, BEZEICHNG STRING",
    "product_groups": "sheet STRING, row_no BIGINT, WG_CODE STRING, WG_NAME STRING",
    "feed_lines": "feed INT, line_no BIGINT, line STRING",
    "customer_extracts": (
        "extract_day DATE, land STRING, rec_no BIGINT, NUMMER STRING, NAME STRING, PLZ STRING, "
        "ORT STRING, EMAIL STRING, UMSATZ DECIMAL(12,2), GESPERRT BOOLEAN"
    ),
    "change_records": (
        "change_id BIGINT, file_name STRING, arrived_at TIMESTAMP, land STRING, NUMMER STRING, "
        "seq BIGINT, changed_at TIMESTAMP, op STRING, NAME STRING, PLZ STRING, ORT STRING, "
        "EMAIL STRING, UMSATZ DECIMAL(12,2)"
    ),
    "source_files": (
        "path STRING, share STRING, land STRING, table_name STRING, mtime TIMESTAMP, "
        "size BIGINT, content BINARY"
    ),
    "load_log": (
        "path STRING, land STRING, table_name STRING, source_mtime TIMESTAMP, "
        "loaded_at TIMESTAMP, target_bytes BIGINT"
    ),
    "memo_files": "path STRING, content BINARY",
    "return_receipts": "receipt_no BIGINT, land STRING, RECHNUNG STRING, ART_NR STRING, MENGE BIGINT, EINGANG STRING",
    "change_manifest": "file_name STRING, changes BIGINT, checksum BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream. The braces make it a pattern, which a
    stream accepts for a single file as well as for a folder of files."""
    folder, _, last = table_path(data_dir, name).rpartition("/")
    return f"{folder}/{{{last}}}"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a stream of arriving Parquet files."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(stream_path(data_dir, name))
