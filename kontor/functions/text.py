"""Text repair expressions for identifiers, codes and dates.

Legacy extracts deliver identifiers that went through a float (``4711.0``),
padded and unpadded numbers, and stray white space of every kind. These
expressions are pure Catalyst expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: tab, newline, the other
# ASCII controls it treats as separators, space, next-line, no-break space
# and the Unicode space separators. Derived from the rule, not listed by hand.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# The same set as a DuckDB expression, for reference SQL.
WHITESPACE_SQL = "||".join(f"chr({ord(c)})" for c in WHITESPACE)

# Dates later than this cannot be represented by the downstream tools, so the
# date rule rejects them as well.
LAST_DATE = "2262-04-11"

_DATE_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_ZERO_SUFFIX = r"\.0+\z"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends (null stays null)."""
    return F.btrim(c, F.lit(WHITESPACE))


def drop_zero_suffix(c: Column) -> Column:
    """Remove one trailing '.' followed only by zeros: '4711.0' -> '4711'."""
    return F.regexp_replace(c, _ZERO_SUFFIX, "")


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``, after a leading minus; never truncate."""
    negative = c.startswith("-")
    body = F.substr(c, F.lit(2))
    padded = F.when(negative, F.concat(F.lit("-"), F.lpad(body, width - 1, "0"))).otherwise(
        F.lpad(c, width, "0")
    )
    return F.when(F.length(c) >= width, c).otherwise(padded)


def norm(c: Column, width: int) -> Column:
    """Normalise an identifier: drop a float suffix, then zero-pad to ``width``."""
    return zero_pad(drop_zero_suffix(c), width)


def legacy_norm(c: Column, width: int) -> Column:
    """The old job's identifier repair, kept for comparisons with its output.

    Null becomes the text 'nan', every literal '.0' is removed wherever it
    occurs ('10.05' becomes '105'), then the text is zero-padded.
    """
    return zero_pad(F.replace(F.coalesce(c, F.lit("nan")), F.lit(".0"), F.lit("")), width)


def legacy_text(c: Column) -> Column:
    """The old job's code repair: null to 'nan', every literal '.0' removed."""
    return F.replace(F.coalesce(c, F.lit("nan")), F.lit(".0"), F.lit(""))


def code_normal_form(c: Column) -> Column:
    """Normal form of a typed product-group code.

    ' 10', '010', '10.0' and '10' all become '10'; blank becomes null.
    """
    s = drop_zero_suffix(strip_ws(c))
    s = F.when(s.rlike(r"^[0-9]+\z"), F.regexp_replace(s, r"^0+(?=[0-9])", "")).otherwise(s)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def slice_text(c: Column, start: int, stop: int) -> Column:
    """Zero-based, half-open slice of a string, like Python's ``s[start:stop]``."""
    return F.substring(c, start + 1, stop - start)


def parse_slash_date(c: Column) -> Column:
    """Parse 'yyyy/M/d' text to a DATE; anything else (or an impossible day) is null."""
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy/M/d"))


def valid_order_date(c: Column, cutoff: str | None = None) -> Column:
    """Date rule of the order date: a real y/M/d date within [cutoff, LAST_DATE]."""
    d = parse_slash_date(c)
    lower = F.lit(cutoff).cast("date") if cutoff else F.lit("0001-01-01").cast("date")
    return F.when(d.between(lower, F.lit(LAST_DATE).cast("date")), d)


def year_prefix_filter(c: Column, cutoff: str) -> Column:
    """A weaker, Parquet-pushable form of the cutoff on 'yyyy/M/d' text.

    Every text that passes ``valid_order_date(c, cutoff)`` starts with a year at
    or after the cutoff year and a slash, so it compares >= 'YYYY/'. Row groups
    whose statistics lie entirely below are skipped at the scan.
    """
    year = _dt.date.fromisoformat(cutoff).year
    return c >= F.lit(f"{year:04d}/")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def nfc_fold(c: Column) -> Column:
    """NFC-normalise, case-fold and collapse white-space runs (vectorised UDF).

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _nfc_fold_udf()(c)


_NFC_UDF = None


def _nfc_fold_udf():
    global _NFC_UDF
    if _NFC_UDF is None:

        @F.pandas_udf("string")
        def _fold(s: pd.Series) -> pd.Series:
            import re
            import unicodedata

            ws = re.compile(r"\s+")

            def one(v):
                if v is None or (isinstance(v, float) and v != v):
                    return None
                return ws.sub(" ", unicodedata.normalize("NFC", v).casefold())

            return s.map(one)

        _NFC_UDF = _fold
    return _NFC_UDF
