"""Business reports over the invoice fact table and the raw extracts.

Money is ``PREIS * |MENGE|`` summed as DECIMAL(38,2), RABATT not applied, so
returns and credits count negative. Reports with several distinct counts
first reduce the facts to invoice grain, so the distinct aggregation works on
one row per invoice instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.text import drop_zero_suffix, strip_ws, valid_order_date
from kontor.operators.dedup import first_per_key
from kontor.operators.sequence import with_previous
from kontor.plans.invoice import (
    INVOICE_CTES_SQL,
    distinct_facts,
    fact_headers,
    fact_inputs,
    fact_lines,
    invoice_facts,
    prepare_headers,
)
from kontor.sources.tables import read_table

MIN_SUPPORT = 5
# Articles of one basket paired by one task; larger baskets are split.
PAIR_CHUNK = 512
TOP_N = 10
CUSTOMER_DAY = "2024-12-31"


def line_value() -> F.Column:
    return F.col("PREIS") * F.abs(F.col("MENGE"))


def _money(c: F.Column) -> F.Column:
    return c.cast("decimal(38,2)")


def _invoice_grain(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Facts reduced to one row per (keys, RECHNUNG, NUMMER) with additive measures."""
    return facts.groupBy(*keys, "RECHNUNG", "NUMMER").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("MENGE").alias("_qty"),
        F.sum(line_value()).alias("_value"),
        F.count("RETOUREART").alias("_returned"),
    )


def sales_by_land_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoices, customers, lines, quantity, value and returns per land."""
    facts = invoice_facts(spark, data_dir).withColumn("month", F.substring("AUF_ANLAGE", 1, 7))
    grain = _invoice_grain(facts, ["land", "month"])
    return grain.groupBy("land", "month").agg(
        F.count_distinct("RECHNUNG").alias("invoices"),
        F.count_distinct("NUMMER").alias("customers"),
        F.sum("_lines").alias("lines"),
        F.sum("_qty").alias("quantity"),
        _money(F.sum("_value")).alias("value"),
        F.sum("_returned").alias("returned_lines"),
    )


def sales_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly lines, absolute quantity and value per land and product group."""
    facts = invoice_facts(spark, data_dir)
    return facts.groupBy("land", F.substring("AUF_ANLAGE", 1, 4).alias("year"), "WG", "WG_NAME").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.abs("MENGE")).alias("quantity"),
        _money(F.sum(line_value())).alias("value"),
    )


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines per land, return kind and reason, with their share of the land's lines."""
    kinds = invoice_facts(spark, data_dir).groupBy("land", "RETOUREART", "RETOUREGRD").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.abs("MENGE")).alias("quantity"),
        _money(F.sum(line_value())).alias("value"),
    )
    # The window sees one row per land, kind and reason, not the facts.
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("land"))
    return kinds.withColumn("share", share).where(F.col("RETOUREART").isNotNull())


def top_articles_per_land(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n best-selling articles of each land by absolute quantity.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so each task sends at most n rows per land.
    """
    facts = invoice_facts(spark, data_dir).where(F.col("ART_NR").isNotNull())
    per_article = facts.groupBy("land", "ART_NR").agg(
        F.sum(F.abs("MENGE")).alias("quantity"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("land").orderBy(F.col("quantity").desc_nulls_last(), F.col("ART_NR").asc())
    ranked = per_article.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("land", F.col("rank").cast("int"), "ART_NR", "quantity", "lines")


def customer_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land and customer: invoices, first and last order day, lines and value."""
    facts = invoice_facts(spark, data_dir).where(F.col("NUMMER").isNotNull())
    grain = facts.groupBy("land", "NUMMER", "RECHNUNG").agg(
        F.min("AUF_ANLAGE").alias("_first"), F.max("AUF_ANLAGE").alias("_last"),
        F.count(F.lit(1)).alias("_lines"), F.sum(line_value()).alias("_value"),
    )
    return grain.groupBy("land", "NUMMER").agg(
        F.count("RECHNUNG").alias("invoices"),
        F.to_date(F.min("_first")).alias("first_order"),
        F.to_date(F.max("_last")).alias("last_order"),
        F.sum("_lines").alias("lines"),
        _money(F.sum("_value")).alias("value"),
    )


def mediacode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, customers and value per campaign media code and land."""
    facts = invoice_facts(spark, data_dir)
    grain = _invoice_grain(facts, ["land", "MEDIACODE"])
    agg = grain.groupBy("land", "MEDIACODE").agg(
        F.count_distinct("RECHNUNG").alias("invoices"),
        F.count_distinct("NUMMER").alias("customers"),
        _money(F.sum("_value")).alias("value"),
    )
    avg = F.when(F.col("invoices") > 0, F.col("value").cast("double") / F.col("invoices"))
    return agg.withColumn("avg_invoice_value", avg)


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily invoices and value per land with running totals.

    The running window holds one row per land and day, so its size is bounded
    by the calendar, not by the data.
    """
    facts = invoice_facts(spark, data_dir).withColumn("day", F.to_date("AUF_ANLAGE"))
    daily = facts.groupBy("land", "day").agg(
        F.count_distinct("RECHNUNG").alias("invoices"), _money(F.sum(line_value())).alias("value")
    )
    w = Window.partitionBy("land").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "land", "day", "invoices", "value",
        F.sum("invoices").over(w).alias("running_invoices"),
        _money(F.sum("value").over(w)).alias("running_value"),
    )


def customer_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive invoices of each customer (skew-safe ordering)."""
    facts = invoice_facts(spark, data_dir).where(F.col("NUMMER").isNotNull() & F.col("RECHNUNG").isNotNull())
    invoices = facts.select("land", "NUMMER", "RECHNUNG", F.to_date("AUF_ANLAGE").alias("order_day")).distinct()
    seq = with_previous(invoices, ["land", "NUMMER"], ["order_day", "RECHNUNG"], ["order_day"])
    return seq.select(
        "land", "NUMMER", "RECHNUNG", "order_day",
        F.col("prev_order_day"),
        F.datediff("order_day", "prev_order_day").cast("int").alias("gap_days"),
    )


def basket_pairs(items: DataFrame, min_support: int, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Unordered article pairs per basket, counted over baskets (``art_a < art_b``).

    ``items`` holds distinct (land, RECHNUNG, ART_NR). Only articles found in at
    least ``min_support`` baskets take part, since a pair is never more frequent
    than either of its articles. A basket with more than ``chunk`` of those
    articles has its left side cut into slices by article hash and its right
    side repeated once per slice, so a hot basket is paired by many tasks
    instead of one; small baskets keep a single slice. Counts are combined
    map-side before the shuffle on the pair.
    """
    frequent = items.groupBy("ART_NR").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_support)
    kept = items.join(frequent.select("ART_NR"), "ART_NR", "left_semi")
    sizes = kept.groupBy("land", "RECHNUNG").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_slices"))
    sliced = kept.join(sizes, ["land", "RECHNUNG"])
    a = sliced.select(
        "land", "RECHNUNG", F.col("ART_NR").alias("art_a"),
        F.pmod(F.xxhash64("ART_NR"), F.col("_slices")).cast("int").alias("_slice"))
    b = sliced.select(
        "land", "RECHNUNG", F.col("ART_NR").alias("art_b"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    pairs = a.join(b, ["land", "RECHNUNG", "_slice"]).where(F.col("art_a") < F.col("art_b"))
    return pairs.groupBy("art_a", "art_b").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_support
    )


def basket_article_pairs(spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Article pairs found together in at least ``min_support`` baskets, with support.

    A basket is one invoice of one land; support is the pair's baskets over
    all baskets.
    """
    facts = invoice_facts(spark, data_dir).where(F.col("ART_NR").isNotNull() & F.col("RECHNUNG").isNotNull())
    items = facts.select("land", "RECHNUNG", "ART_NR").distinct()
    total = items.select("land", "RECHNUNG").distinct().agg(F.count(F.lit(1)).alias("_baskets"))
    counted = basket_pairs(items, min_support)
    return counted.select(
        "art_a", "art_b", "baskets", (F.col("baskets") / total.scalar()).alias("support")
    )


def thumbnail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fact lines with a product image, per land and product group."""
    facts = invoice_facts(spark, data_dir)
    agg = facts.groupBy("land", "WG").agg(
        F.count(F.lit(1)).alias("lines"), F.count("Thumbnail").alias("with_thumbnail")
    )
    return agg.withColumn("coverage", F.col("with_thumbnail") / F.col("lines"))


def current_customers(extracts: DataFrame, day: str = CUSTOMER_DAY) -> DataFrame:
    """One row per customer number from one extract day, lowest rec_no over all lands."""
    day_rows = extracts.where(F.col("extract_day") == F.lit(day).cast("date")).where(F.col("NUMMER").isNotNull())
    return first_per_key(day_rows.select("NUMMER", "rec_no", "NAME", "PLZ", "ORT", "GESPERRT"), ["NUMMER"], ["rec_no"])


def invoice_facts_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the customer's current name, postcode, place and block flag."""
    headers, *others = fact_inputs(spark, data_dir)
    customers = current_customers(read_table(spark, data_dir, "customer_extracts"))
    # The customer depends on the header alone, and headers are far fewer and narrower than facts.
    return distinct_facts(fact_headers(headers).join(customers.drop("rec_no"), "NUMMER", "left"), fact_lines(*others))


def unknown_articles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold article numbers missing from the article master, with their volume."""
    lines = read_table(spark, data_dir, "invoice_lines").withColumn("ART_NR", strip_ws(F.col("ART_NR")))
    lines = lines.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    known = read_table(spark, data_dir, "articles").select(strip_ws(F.col("NUMMER")).alias("ART_NR"))
    unknown = lines.join(known.where(F.col("ART_NR").isNotNull()), "ART_NR", "left_anti")
    return unknown.groupBy("ART_NR").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("land").alias("lands"),
        F.sum("MENGE").alias("quantity"),
        F.min("rec_no").alias("first_rec_no"),
    )


def order_to_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to invoice document per land and order month."""
    headers = prepare_headers(read_table(spark, data_dir, "invoice_headers"))
    doc_day = valid_order_date(F.col("DATUM"))
    lagged = headers.select(
        "land", F.substring("AUF_ANLAGE", 1, 7).alias("month"),
        F.datediff(doc_day, F.to_date("AUF_ANLAGE")).alias("lag"),
    ).where(F.col("lag").isNotNull())
    return lagged.groupBy("land", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of invoice numbers missing from each land's sequence (all dates)."""
    headers = read_table(spark, data_dir, "invoice_headers")
    text = drop_zero_suffix(strip_ws(F.col("RECH_NR")))
    numbers = headers.select(
        "land", F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")).alias("num")
    ).where(F.col("num").isNotNull()).distinct()
    seq = with_previous(numbers, ["land"], ["num"], ["num"])
    gaps = seq.where(F.col("num") - F.col("prev_num") > 1)
    return gaps.select(
        "land",
        (F.col("prev_num") + 1).alias("gap_from"),
        (F.col("num") - 1).alias("gap_to"),
        (F.col("num") - F.col("prev_num") - 1).alias("missing"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_VALUE = "PREIS * abs(MENGE)"

SALES_BY_LAND_MONTH_SQL = INVOICE_CTES_SQL + f"""
SELECT land, substr(AUF_ANLAGE, 1, 7) AS month, count(DISTINCT RECHNUNG) AS invoices,
       count(DISTINCT NUMMER) AS customers, count(*) AS lines, sum(MENGE) AS quantity,
       CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value, count(RETOUREART) AS returned_lines
FROM facts GROUP BY 1, 2"""

SALES_BY_PRODUCT_GROUP_SQL = INVOICE_CTES_SQL + f"""
SELECT land, substr(AUF_ANLAGE, 1, 4) AS year, WG, WG_NAME, count(*) AS lines, sum(abs(MENGE)) AS quantity,
       CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value
FROM facts GROUP BY 1, 2, 3, 4"""

RETURNS_BY_REASON_SQL = INVOICE_CTES_SQL + f"""
SELECT r.land, r.RETOUREART, r.RETOUREGRD, r.lines, r.quantity, r.value, r.lines / t.n AS share
FROM (SELECT land, RETOUREART, RETOUREGRD, count(*) AS lines, sum(abs(MENGE)) AS quantity,
             CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value
      FROM facts WHERE RETOUREART IS NOT NULL GROUP BY 1, 2, 3) r
JOIN (SELECT land, count(*) AS n FROM facts GROUP BY 1) t ON r.land = t.land"""

TOP_ARTICLES_PER_LAND_SQL = INVOICE_CTES_SQL + f"""
SELECT land, CAST(rank AS INTEGER) AS rank, ART_NR, quantity, lines FROM (
  SELECT land, ART_NR, quantity, lines,
         row_number() OVER (PARTITION BY land ORDER BY quantity DESC NULLS LAST, ART_NR) AS rank
  FROM (SELECT land, ART_NR, sum(abs(MENGE)) AS quantity, count(*) AS lines
        FROM facts WHERE ART_NR IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {TOP_N}"""

CUSTOMER_INVOICE_SUMMARY_SQL = INVOICE_CTES_SQL + f"""
SELECT land, NUMMER, count(DISTINCT RECHNUNG) AS invoices, CAST(min(AUF_ANLAGE) AS DATE) AS first_order,
       CAST(max(AUF_ANLAGE) AS DATE) AS last_order, count(*) AS lines,
       CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value
FROM facts WHERE NUMMER IS NOT NULL GROUP BY 1, 2"""

MEDIACODE_SUMMARY_SQL = INVOICE_CTES_SQL + f"""
SELECT land, MEDIACODE, invoices, customers, value,
       CASE WHEN invoices > 0 THEN CAST(value AS DOUBLE) / invoices END AS avg_invoice_value
FROM (SELECT land, MEDIACODE, count(DISTINCT RECHNUNG) AS invoices, count(DISTINCT NUMMER) AS customers,
             CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value FROM facts GROUP BY 1, 2)"""

DAILY_RUNNING_TOTALS_SQL = INVOICE_CTES_SQL + f"""
SELECT land, day, invoices, value,
       sum(invoices) OVER (PARTITION BY land ORDER BY day) AS running_invoices,
       CAST(sum(value) OVER (PARTITION BY land ORDER BY day) AS DECIMAL(38,2)) AS running_value
FROM (SELECT land, CAST(AUF_ANLAGE AS DATE) AS day, count(DISTINCT RECHNUNG) AS invoices,
             CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS value FROM facts GROUP BY 1, 2)"""

CUSTOMER_PURCHASE_INTERVALS_SQL = INVOICE_CTES_SQL + """
SELECT land, NUMMER, RECHNUNG, order_day, prev_order_day,
       CAST(order_day - prev_order_day AS INTEGER) AS gap_days
FROM (SELECT *, lag(order_day) OVER (PARTITION BY land, NUMMER ORDER BY order_day, RECHNUNG) AS prev_order_day
      FROM (SELECT DISTINCT land, NUMMER, RECHNUNG, CAST(AUF_ANLAGE AS DATE) AS order_day
            FROM facts WHERE NUMMER IS NOT NULL AND RECHNUNG IS NOT NULL))"""

BASKET_ARTICLE_PAIRS_SQL = INVOICE_CTES_SQL + f""",
items AS (SELECT DISTINCT land, RECHNUNG, ART_NR FROM facts WHERE ART_NR IS NOT NULL AND RECHNUNG IS NOT NULL)
SELECT a.ART_NR AS art_a, b.ART_NR AS art_b, count(*) AS baskets,
       count(*) / (SELECT count(*) FROM (SELECT DISTINCT land, RECHNUNG FROM items)) AS support
FROM items a JOIN items b ON a.land = b.land AND a.RECHNUNG = b.RECHNUNG AND a.ART_NR < b.ART_NR
GROUP BY 1, 2 HAVING count(*) >= {MIN_SUPPORT}"""

THUMBNAIL_COVERAGE_SQL = INVOICE_CTES_SQL + """
SELECT land, WG, count(*) AS lines, count(Thumbnail) AS with_thumbnail, count(Thumbnail) / count(*) AS coverage
FROM facts GROUP BY 1, 2"""

INVOICE_FACTS_WITH_CUSTOMERS_SQL = INVOICE_CTES_SQL + f""",
cust AS (SELECT NUMMER, NAME, PLZ, ORT, GESPERRT FROM (
  SELECT *, row_number() OVER (PARTITION BY NUMMER ORDER BY rec_no, NAME, PLZ, ORT, GESPERRT) AS rn
  FROM customer_extracts WHERE extract_day = DATE '{CUSTOMER_DAY}' AND NUMMER IS NOT NULL) WHERE rn = 1)
SELECT f.*, c.NAME, c.PLZ, c.ORT, c.GESPERRT FROM facts f LEFT JOIN cust c ON f.NUMMER = c.NUMMER"""

UNKNOWN_ARTICLES_REPORT_SQL = INVOICE_CTES_SQL + """,
ul AS (SELECT land, rec_no, MENGE, trim(ART_NR, {ws}) AS ART_NR FROM invoice_lines),
ka AS (SELECT DISTINCT trim(NUMMER, {ws}) AS ART_NR FROM articles WHERE NUMMER IS NOT NULL)
SELECT ART_NR, count(*) AS lines, count(DISTINCT land) AS lands, sum(MENGE) AS quantity, min(rec_no) AS first_rec_no
FROM ul WHERE ART_NR IS NOT NULL AND ART_NR <> '' AND ART_NR NOT IN (SELECT ART_NR FROM ka WHERE ART_NR IS NOT NULL)
GROUP BY 1"""

ORDER_TO_INVOICE_LAG_SQL = INVOICE_CTES_SQL + """
SELECT land, substr(AUF_ANLAGE, 1, 7) AS month, count(*) AS invoices, avg(lag) AS avg_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS negative
FROM (SELECT land, AUF_ANLAGE, date_diff('day', CAST(AUF_ANLAGE AS DATE), {datum}) AS lag FROM ph)
WHERE lag IS NOT NULL GROUP BY 1, 2"""

INVOICE_NUMBER_GAPS_SQL = """
WITH n AS (
  SELECT DISTINCT land, CAST(t AS BIGINT) AS num FROM (
    SELECT land, regexp_replace(trim(RECH_NR, {ws}), '\\.0+$', '') AS t FROM invoice_headers)
  WHERE regexp_full_match(t, '[0-9]+')),
s AS (SELECT land, num, lag(num) OVER (PARTITION BY land ORDER BY num) AS prev FROM n)
SELECT land, prev + 1 AS gap_from, num - 1 AS gap_to, num - prev - 1 AS missing FROM s WHERE num - prev > 1"""


def _fill_sql():
    from kontor.functions.text import LAST_DATE, WHITESPACE_SQL

    datum = (f"(CASE WHEN regexp_full_match(DATUM, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
             f"AND CAST(try_strptime(DATUM, '%Y/%m/%d') AS DATE) <= DATE '{LAST_DATE}' "
             f"THEN CAST(try_strptime(DATUM, '%Y/%m/%d') AS DATE) END)")
    return WHITESPACE_SQL, datum


_WS, _DATUM = _fill_sql()
UNKNOWN_ARTICLES_REPORT_SQL = UNKNOWN_ARTICLES_REPORT_SQL.replace("{ws}", _WS)
ORDER_TO_INVOICE_LAG_SQL = ORDER_TO_INVOICE_LAG_SQL.replace("{datum}", _DATUM)
INVOICE_NUMBER_GAPS_SQL = INVOICE_NUMBER_GAPS_SQL.replace("{ws}", _WS)
