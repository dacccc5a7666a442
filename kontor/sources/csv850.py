"""Semicolon CSV in code page 850, the legacy systems' exchange format.

Lines are rendered with Catalyst expressions: fields joined by ';', null as
an empty field, and a field wrapped in double quotes (inner quotes doubled)
exactly when it contains ';', a double quote, CR or LF. Decimals print plainly
with their scale.

Two writers are provided:

``publish_per_group``  one file per group value (a land), encoded strictly in code page
    850 by Spark, joined and moved into place by the file system itself, so any store that
    Hadoop reaches will do. A group whose text holds a character code page 850 lacks is
    reported as failed and its previous file is kept.
``write_csv`` / ``read_csv``  Spark's CSV source in ISO-8859-1 with the upper
    128 characters translated, for lossless round trips of whole tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.codepage import cp850_unmappable, from_cp850_carrier, to_cp850_carrier
from kontor.session import materialize
from kontor.sources.stored import _fs


def csv_field(c: F.Column) -> F.Column:
    """One CSV field: quoted when needed, null as empty."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike("[;\"\r\n]"), quoted).otherwise(text), F.lit(""))


def csv_line(columns: Sequence[str]) -> F.Column:
    return F.concat_ws(";", *[csv_field(F.col(c)) for c in columns])


def header_line(columns: Sequence[str]) -> str:
    return ";".join(columns)


def _joined(system, parts: list, gateway):
    """One file with the bytes of ``parts`` in order; the file system appends the others to the first."""
    if len(parts) > 1:
        rest = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            rest[i] = part
        system.concat(parts[0], rest)
    return parts[0]


def publish_per_group(lines: DataFrame, out_dir: str, group_col: str = "land", order_col: str = "line_no",
                      suffix: str = ".csv") -> DataFrame:
    """Write one CRLF-terminated code page 850 file per group value.

    ``lines`` holds (group_col, order_col, text); group values must be usable as file names. Lines
    are stored once, with their bytes. Where the file system can append files to each other without
    copying them (``concat``), ranges of (group, order) are written as parts by many tasks and
    then joined; elsewhere one task writes each group. A finished file replaces
    the previous one in one step. A group with a character code page 850 lacks is
    reported as failed and its previous file is kept. Returns one status row per
    group: written (with line and byte counts) or failed (with the reason).
    """
    spark = lines.sparkSession
    text = F.col("text")
    encoded = materialize(lines.select(
        group_col, order_col, F.when(cp850_unmappable(text), text).alias("bad"),
        F.when(~cp850_unmappable(text), F.encode(to_cp850_carrier(text), "ISO-8859-1")).alias("data")), "csv-lines")
    groups = encoded.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("data") + 2).alias("bytes"), F.min("bad").alias("bad")).collect()
    good = [r[group_col] for r in groups if r["bad"] is None]

    system, out, jvm = _fs(spark, out_dir)
    staging = jvm.org.apache.hadoop.fs.Path(out, f"_parts-{uuid.uuid4().hex[:12]}")
    wanted = encoded.where(F.col(group_col).isin(good))
    if system.hasPathCapability(out, "fs.capability.paths.concat"):
        dealt = wanted.repartitionByRange(group_col, order_col)
    else:
        dealt = wanted.repartition(max(len(good), 1), group_col)
    try:
        # A string cast from bytes keeps them, and the text writer writes them as they are.
        (dealt.sortWithinPartitions(group_col, order_col).select(group_col, F.col("data").cast("string").alias("value"))
         .write.partitionBy(group_col).option("lineSep", "\r\n").text(staging.toString()))
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        replace = SparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        for folder in (status.getPath() for status in system.listStatus(staging) if status.isDirectory()):
            group = unquote(folder.getName().split("=", 1)[1])
            parts = sorted((status.getPath() for status in system.listStatus(folder)), key=lambda p: p.getName())
            files.rename(_joined(system, parts, SparkContext._gateway), jvm.org.apache.hadoop.fs.Path(out, f"{group}{suffix}"), replace)
    finally:
        system.delete(staging, True)
    rows = [(r[group_col], "written", r["lines"], r["bytes"], None) if r["bad"] is None else
            (r[group_col], "failed", None, None, f"character not in code page 850: {r['bad']}") for r in groups]
    return spark.createDataFrame(rows, f"{group_col} string, status string, lines bigint, bytes bigint, error string")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed ';' CSV in code page 850 (fails on unmappable text)."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            checked = F.when(cp850_unmappable(c), F.raise_error(F.concat(
                F.lit(f"column {field.name}: character not in code page 850: "), c))).otherwise(c)
            c = to_cp850_carrier(checked)
        out.append(c.alias(field.name))
    (df.select(*out).write.mode("overwrite")
     .option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")
     .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read headed ';' CSV in code page 850 with a declared schema (no inference)."""
    df = (spark.read.schema(schema).option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")
          .option("quote", '"').option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[from_cp850_carrier(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in schema.fields])
