"""Validation and conflict reports for the raw extracts.

Quarantines evaluate every check on every row and emit one row per failed
check. Checks that need other rows (repeated records, invoice numbers issued
twice, unknown invoices or articles) are aggregates joined back by key, not
windows, so a key shared by a third of the rows never ends up whole in one
task; null keys are excluded before grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.text import LAST_DATE, WHITESPACE_SQL, code_normal_form, norm, strip_ws, valid_order_date
from kontor.plans.invoice import (
    INVOICE_CTES_SQL,
    INVOICE_WIDTH,
    _code_sql,
    _date_sql,
    _norm_sql,
    _trim_sql,
    thumbnail_dim,
)
from kontor.sources.feeds import feed_rows_parsed as parse_feed_rows
from kontor.sources.feeds import parse_feed_lines
from kontor.sources.tables import read_table
from kontor.sources.workbook import FIRST_SHEET, read_first_sheet


def _blank(c: F.Column) -> F.Column:
    t = strip_ws(c)
    return t.isNull() | (t == "")


def _repeated(df: DataFrame) -> DataFrame:
    return df.groupBy("land", "rec_no").count().where(F.col("count") > 1).select("land", "rec_no")


def _flag(df: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: the row's ``on`` values occur in ``keys``."""
    marked = keys.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(marked, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _reasons(df: DataFrame, checks: list[tuple[str, F.Column]]) -> DataFrame:
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return df.select("land", "rec_no", F.explode(arr).alias("reason")).distinct()


def check_headers(headers: DataFrame) -> DataFrame:
    """Quarantine rows (land, rec_no, reason) for failing invoice headers."""
    h = headers.withColumn("_nr", norm(F.col("RECH_NR"), INVOICE_WIDTH))
    dup = (h.where(F.col("_nr").isNotNull()).groupBy("land", "_nr")
           .agg(F.count_distinct("rec_no").alias("_n")).where(F.col("_n") > 1))
    h = _flag(h, dup, ["land", "_nr"], "_dup")
    h = _flag(h, _repeated(headers), ["land", "rec_no"], "_rep")
    return _reasons(h, [
        ("no_invoice_number", _blank(F.col("RECH_NR"))),
        ("bad_order_date", valid_order_date(F.col("AUF_ANLAGE")).isNull()),
        ("bad_reference", F.col("VERWEIS").isNull() | ~F.col("VERWEIS").rlike(r"^KD[0-9]{12}\z")),
        ("duplicate_invoice", F.col("_dup")),
        ("repeated_row", F.col("_rep")),
    ])


def passing_rows(df: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows of ``df`` without any quarantine reason."""
    return df.join(quarantine.select("land", "rec_no").distinct(), ["land", "rec_no"], "left_anti")


def check_lines(lines: DataFrame, headers: DataFrame, articles: DataFrame) -> DataFrame:
    """Quarantine rows (land, rec_no, reason) for failing invoice lines."""
    l = lines.withColumns({"_nr": norm(F.col("RECHNUNG"), INVOICE_WIDTH), "_art": strip_ws(F.col("ART_NR"))})
    known_inv = headers.select("land", norm(F.col("RECH_NR"), INVOICE_WIDTH).alias("_nr")).where(
        F.col("_nr").isNotNull())
    known_art = articles.select(strip_ws(F.col("NUMMER")).alias("_art")).where(F.col("_art").isNotNull())
    l = _flag(l, known_inv, ["land", "_nr"], "_inv_ok")
    l = _flag(l, known_art, ["_art"], "_art_ok")
    l = _flag(l, _repeated(lines), ["land", "rec_no"], "_rep")
    no_inv = _blank(F.col("RECHNUNG"))
    no_art = _blank(F.col("ART_NR"))
    return _reasons(l, [
        ("no_invoice_number", no_inv),
        ("unknown_invoice", ~no_inv & ~F.col("_inv_ok")),
        ("no_article", no_art),
        ("unknown_article", ~no_art & ~F.col("_art_ok")),
        ("no_price", F.col("PREIS").isNull()),
        ("repeated_row", F.col("_rep")),
    ])


def header_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing invoice header rows with the reasons they fail."""
    return check_headers(read_table(spark, data_dir, "invoice_headers"))


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing invoice line rows, checked against headers and the article master."""
    return check_lines(read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "invoice_headers"),
                       read_table(spark, data_dir, "articles"))


def write_quarantine(df: DataFrame, quarantine: DataFrame, passing_path: str, quarantine_path: str) -> None:
    """Store failing rows with their reasons and pass only the passing rows on."""
    quarantine.join(df, ["land", "rec_no"]).write.mode("overwrite").parquet(quarantine_path)
    passing_rows(df, quarantine).write.mode("overwrite").parquet(passing_path)


def article_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article numbers on several master rows, with spellings and groups."""
    arts = read_table(spark, data_dir, "articles").withColumn("ART_NR", strip_ws(F.col("NUMMER")))
    arts = arts.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    agg = arts.groupBy("ART_NR").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("NUMMER").alias("spellings"),
        F.count_distinct(code_normal_form(F.col("WARENGR"))).alias("groups"),
        F.min("rec_no").alias("first_rec_no"),
    )
    return agg.where(F.col("rows") > 1)


def group_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook codes defined more than once after normalising their typing."""
    sheet = read_first_sheet(read_table(spark, data_dir, "product_groups")).withColumn(
        "WG", code_normal_form(F.col("WG_CODE"))).where(F.col("WG").isNotNull())
    agg = sheet.groupBy("WG").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("WG_NAME").alias("names"),
        F.min(F.struct("row_no", "WG_NAME")).getField("WG_NAME").alias("first_name"),
    )
    return agg.where(F.col("rows") > 1)


def feed_rows_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed data lines split into ProdIndex and Thumbnail, with their shape."""
    return parse_feed_rows(read_table(spark, data_dir, "feed_lines"))


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose feed lines give different thumbnails, and the one chosen."""
    feeds = read_table(spark, data_dir, "feed_lines")
    parsed = parse_feed_lines(feeds).withColumn("ART_NR", strip_ws(F.col("ProdIndex")))
    parsed = parsed.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    agg = parsed.groupBy("ART_NR").agg(
        F.count_distinct("Thumbnail").alias("thumbnails"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("thumbnails") > 1)
    chosen = thumbnail_dim(feeds).withColumnRenamed("Thumbnail", "chosen")
    return agg.join(chosen, "ART_NR", "left").select("ART_NR", "thumbnails", "lines", "chosen")


CUSTOMER_VALUES = ["NAME", "PLZ", "ORT", "EMAIL", "UMSATZ", "GESPERRT"]


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers on several rows of one daily extract."""
    ext = read_table(spark, data_dir, "customer_extracts").where(F.col("NUMMER").isNotNull())
    values = F.struct(*CUSTOMER_VALUES)
    agg = ext.groupBy("extract_day", "land", "NUMMER").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.min("rec_no").alias("first_rec_no"),
    ).where(F.col("rows") > 1)
    return agg.select("extract_day", "land", "NUMMER", "rows",
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"), "first_rec_no")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_BLANK = "({x} IS NULL OR trim({x}, " + WHITESPACE_SQL + ") = '')"
_DATE_NO_CUTOFF = "(" + _date_sql("AUF_ANLAGE") + f" <= DATE '{LAST_DATE}')"

HEADER_QUARANTINE_SQL = f"""
WITH h AS (SELECT *, {_norm_sql('RECH_NR', 12)} AS nr FROM invoice_headers),
dup AS (SELECT land, nr FROM h WHERE nr IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT rec_no) > 1),
rep AS (SELECT land, rec_no FROM invoice_headers GROUP BY 1, 2 HAVING count(*) > 1)
SELECT DISTINCT land, rec_no, reason FROM (
  SELECT land, rec_no, 'no_invoice_number' AS reason FROM h WHERE {_BLANK.format(x='RECH_NR')}
  UNION ALL SELECT land, rec_no, 'bad_order_date' FROM h WHERE {_DATE_NO_CUTOFF} IS NOT TRUE
  UNION ALL SELECT land, rec_no, 'bad_reference' FROM h
            WHERE VERWEIS IS NULL OR NOT regexp_full_match(VERWEIS, 'KD[0-9]{{12}}')
  UNION ALL SELECT h.land, h.rec_no, 'duplicate_invoice' FROM h JOIN dup ON h.land = dup.land AND h.nr = dup.nr
  UNION ALL SELECT land, rec_no, 'repeated_row' FROM rep)"""

LINE_QUARANTINE_SQL = f"""
WITH l AS (SELECT *, {_norm_sql('RECHNUNG', 12)} AS nr, {_trim_sql('ART_NR')} AS art FROM invoice_lines),
inv AS (SELECT DISTINCT land, {_norm_sql('RECH_NR', 12)} AS nr FROM invoice_headers WHERE RECH_NR IS NOT NULL),
art AS (SELECT DISTINCT {_trim_sql('NUMMER')} AS art FROM articles WHERE NUMMER IS NOT NULL),
rep AS (SELECT land, rec_no FROM invoice_lines GROUP BY 1, 2 HAVING count(*) > 1)
SELECT DISTINCT land, rec_no, reason FROM (
  SELECT land, rec_no, 'no_invoice_number' AS reason FROM l WHERE {_BLANK.format(x='RECHNUNG')}
  UNION ALL SELECT land, rec_no, 'unknown_invoice' FROM l WHERE NOT {_BLANK.format(x='RECHNUNG')}
            AND NOT EXISTS (SELECT 1 FROM inv WHERE inv.land = l.land AND inv.nr = l.nr)
  UNION ALL SELECT land, rec_no, 'no_article' FROM l WHERE {_BLANK.format(x='ART_NR')}
  UNION ALL SELECT land, rec_no, 'unknown_article' FROM l WHERE NOT {_BLANK.format(x='ART_NR')}
            AND NOT EXISTS (SELECT 1 FROM art WHERE art.art = l.art)
  UNION ALL SELECT land, rec_no, 'no_price' FROM l WHERE PREIS IS NULL
  UNION ALL SELECT land, rec_no, 'repeated_row' FROM rep)"""

ARTICLE_KEY_CONFLICTS_SQL = f"""
SELECT ART_NR, count(*) AS rows, count(DISTINCT NUMMER) AS spellings, count(DISTINCT g) AS groups,
       min(rec_no) AS first_rec_no
FROM (SELECT {_trim_sql('NUMMER')} AS ART_NR, NUMMER, {_code_sql('WARENGR')} AS g, rec_no FROM articles)
WHERE ART_NR IS NOT NULL AND ART_NR <> '' GROUP BY 1 HAVING count(*) > 1"""

GROUP_CODE_CONFLICTS_SQL = f"""
SELECT WG, count(*) AS rows, count(DISTINCT WG_NAME) AS names, arg_min(WG_NAME, row_no) AS first_name
FROM (SELECT {_code_sql('WG_CODE')} AS WG, WG_NAME, row_no FROM product_groups WHERE sheet = '{FIRST_SHEET}')
WHERE WG IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

FEED_ROWS_PARSED_SQL = INVOICE_CTES_SQL + """
SELECT feed, line_no, ProdIndex, Thumbnail, fields, header_fields,
       CASE WHEN fields < header_fields THEN 'short' WHEN fields > header_fields THEN 'long' ELSE 'ok' END AS shape
FROM feed_parsed"""

FEED_CONFLICTS_SQL = INVOICE_CTES_SQL + f"""
SELECT c.ART_NR, c.thumbnails, c.lines, t.Thumbnail AS chosen FROM (
  SELECT ART_NR, count(DISTINCT Thumbnail) AS thumbnails, count(*) AS lines
  FROM (SELECT {_trim_sql('ProdIndex')} AS ART_NR, Thumbnail FROM feed_parsed)
  WHERE ART_NR IS NOT NULL AND ART_NR <> '' GROUP BY 1 HAVING count(DISTINCT Thumbnail) > 1) c
LEFT JOIN thumbs t ON c.ART_NR = t.ART_NR"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT extract_day, land, NUMMER, count(*) AS rows,
       count(DISTINCT (NAME, PLZ, ORT, EMAIL, UMSATZ, GESPERRT)) > 1 AS differing, min(rec_no) AS first_rec_no
FROM customer_extracts WHERE NUMMER IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1"""
