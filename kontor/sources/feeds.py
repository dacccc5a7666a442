"""Shop export feeds delivered as raw tab-separated text lines.

Each feed names its columns in line 0 and orders them its own way, so fields
are located by header name per feed. Lines are split on tab without quoting;
short lines give nulls for the missing fields and long lines keep their
extra fields out of the way (they are flagged, not dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _field(fields, pos):
    value = F.get(fields, pos - 1)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_feed_lines(feed_lines: DataFrame, columns=("ProdIndex", "Thumbnail")) -> DataFrame:
    """Data lines of all feeds with the named fields picked by header position.

    Output: feed, line_no, one raw (untrimmed) column per name, fields,
    header_fields. The header table holds one row per feed, so broadcasting it
    is bounded by the number of feeds, not by the data.
    """
    headers = feed_lines.where(F.col("line_no") == 0).select(
        "feed",
        F.size(F.split("line", "\t", -1)).alias("header_fields"),
        *[F.array_position(F.split("line", "\t", -1), name).cast("int").alias(f"_pos_{name}") for name in columns],
    )
    data = feed_lines.where(F.col("line_no") > 0).select(
        "feed", "line_no", F.split("line", "\t", -1).alias("_fields")
    )
    joined = data.join(F.broadcast(headers), "feed", "inner")
    return joined.select(
        "feed",
        "line_no",
        *[_field(F.col("_fields"), F.col(f"_pos_{name}")).alias(name) for name in columns],
        F.size("_fields").alias("fields"),
        "header_fields",
    )


def feed_rows_parsed(feed_lines: DataFrame) -> DataFrame:
    """Parsed feed rows with their shape: 'short', 'long' or 'ok'."""
    parsed = parse_feed_lines(feed_lines)
    shape = (
        F.when(F.col("fields") < F.col("header_fields"), "short")
        .when(F.col("fields") > F.col("header_fields"), "long")
        .otherwise("ok")
    )
    return parsed.select(
        "feed", "line_no", "ProdIndex", "Thumbnail", "fields", "header_fields", shape.alias("shape")
    )


def skip_long_rows(parsed: DataFrame) -> DataFrame:
    """The skipping mode: drop lines with more fields than the header."""
    return parsed.where(F.col("shape") != "long")
