"""Audits of the invoice fact table, and reports for buyers and customer care.

They show what the fact job removed from the raw extracts, how many rows the old
job's accidents touched, which articles come back too often, and what one person
is worth under all their customer numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.text import LAST_DATE, drop_zero_suffix, norm, strip_ws, valid_order_date
from kontor.plans.invoice import (
    INVOICE_CTES_SQL,
    INVOICE_WIDTH,
    _date_sql,
    _norm_sql,
    _trim_sql,
    header_line_join,
    invoice_facts,
    prepare_headers,
)
from kontor.plans.quality import feed_rows_parsed
from kontor.plans.reports import line_value
from kontor.plans.sketches import customer_duplicate_clusters
from kontor.sources.tables import read_table

MIN_LINES = 20


def _money(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")


def land_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, joined and final lines and value per land and month.

    A raw line's month is that of the latest valid order date among its headers,
    without the cutoff; lines without one have a null month. Each source is
    reduced to land and month before the three meet.
    """
    number = norm(F.col("RECH_NR"), INVOICE_WIDTH)
    dated = (read_table(spark, data_dir, "invoice_headers").select(
        F.col("land").alias("_land"), number.alias("_number"), valid_order_date(F.col("AUF_ANLAGE")).alias("day"))
        .where(F.col("_number").isNotNull()).groupBy("_land", "_number")
        .agg(F.date_format(F.max("day"), "yyyy-MM").alias("month")))
    lines = read_table(spark, data_dir, "invoice_lines").select(
        "land", norm(F.col("RECHNUNG"), INVOICE_WIDTH).alias("number"), line_value().alias("value"))
    raw = lines.join(dated, (F.col("land") == F.col("_land")) & (F.col("number") == F.col("_number")), "left")
    raw = raw.groupBy("land", "month").agg(
        F.count(F.lit(1)).alias("raw_lines"), F.count_if(F.col("_number").isNull()).alias("unmatched"),
        F.sum("value").alias("raw_value"))
    month = F.substring("AUF_ANLAGE", 1, 7).alias("month")
    joined = header_line_join(spark, data_dir).groupBy("land", month).agg(F.count(F.lit(1)).alias("joined_lines"))
    facts = invoice_facts(spark, data_dir).groupBy("land", month).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum(line_value()).alias("fact_value"))
    parts = raw.unionByName(joined, allowMissingColumns=True).unionByName(facts, allowMissingColumns=True)
    counts = ["raw_lines", "unmatched", "joined_lines", "fact_lines"]
    return parts.groupBy("land", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[_money(F.sum(c)).alias(c) for c in ("raw_value", "fact_value")])


def article_return_rates(spark: SparkSession, data_dir: str, min_lines: int = MIN_LINES) -> DataFrame:
    """Share of returned lines per article with at least ``min_lines`` lines, beside
    that of its product group."""
    facts = invoice_facts(spark, data_dir).where(F.col("ART_NR") != "")
    # An article has one group, so this is one row per article.
    articles = facts.groupBy("ART_NR", "WG", "WG_NAME").agg(
        F.count(F.lit(1)).alias("lines"), F.count("RETOUREART").alias("returned_lines"))
    groups = articles.groupBy(F.col("WG").alias("_group")).agg(
        F.sum("lines").alias("group_lines"), (F.sum("returned_lines") / F.sum("lines")).alias("group_return_rate"))
    return articles.where(F.col("lines") >= min_lines).join(groups, F.col("WG").eqNullSafe(F.col("_group"))).select(
        "ART_NR", "WG", "WG_NAME", "lines", "returned_lines", (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
        "group_lines", "group_return_rate")


def customer_value_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, first and last order and value per person: the customer numbers of
    a duplicate cluster together, any other number on its own."""
    invoices = invoice_facts(spark, data_dir).where(F.col("NUMMER").isNotNull()).groupBy("NUMMER", "land", "RECHNUNG").agg(
        F.min("AUF_ANLAGE").alias("first"), F.max("AUF_ANLAGE").alias("last"), F.sum(line_value()).alias("value"))
    person = F.coalesce("cluster_id", "NUMMER").alias("cluster_id")
    invoice = F.when(F.col("RECHNUNG").isNotNull(), F.struct("land", "RECHNUNG"))
    return (invoices.join(customer_duplicate_clusters(spark, data_dir).select("NUMMER", "cluster_id"), "NUMMER", "left")
            .groupBy(person).agg(
                F.count_distinct("NUMMER").alias("numbers"), F.count_distinct(invoice).alias("invoices"),
                F.min("first").cast("date").alias("first_order"), F.max("last").cast("date").alias("last_order"),
                _money(F.sum("value")).alias("value")))


def legacy_accident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per land that each main accident of the old invoice job invented or
    altered. The rows it invented are counted, never built."""
    headers, lines = read_table(spark, data_dir, "invoice_headers"), read_table(spark, data_dir, "invoice_lines")

    def lost(number: F.Column) -> F.Column:
        return F.count_if(F.coalesce(F.replace(number, F.lit(".0"), F.lit("")) != drop_zero_suffix(number), F.lit(False)))

    kept = prepare_headers(headers.withColumn("MEDIACODE", F.col("RECH_NR")))  # the original number beside the repaired one
    of_headers = kept.groupBy("land").agg(
        F.count_if(F.col("RECH_NR").isNull()).alias("null_headers"), lost(F.col("MEDIACODE")).alias("lost_headers"))
    of_lines = lines.groupBy("land").agg(
        F.count_if(F.col("RECHNUNG").isNull()).alias("null_lines"), lost(F.col("RECHNUNG")).alias("lost_lines"))

    first_blank = (feed_rows_parsed(spark, data_dir).where(F.col("ProdIndex").isNull()).orderBy("feed", "line_no")
                   .select("Thumbnail").first())
    matched = first_blank is not None and first_blank["Thumbnail"] is not None
    twins = read_table(spark, data_dir, "articles").groupBy(strip_ws(F.col("NUMMER")).alias("_article")).agg(
        (F.count_distinct("NUMMER") - 1).alias("twins")).where(F.col("twins") > 0)
    joined = header_line_join(spark, data_dir)
    of_joined = joined.join(twins, F.col("ART_NR") == F.col("_article"), "left").groupBy("land").agg(
        (F.count_if(F.col("ART_NR").isNull()) if matched else F.lit(0).cast("long")).alias("null_articles"),
        F.count_if(F.col("ART_NR").isNotNull() & F.col("Thumbnail").isNull()).alias("nan_images"),
        F.sum("twins").alias("article_twins"))
    lands = headers.select("land").union(lines.select("land")).distinct()
    counts = lands.join(of_headers, "land", "left").join(of_lines, "land", "left").join(of_joined, "land", "left").na.fill(0)
    return counts.select("land", F.explode(F.array(*[
        F.struct(F.lit(name).alias("accident"), rows.alias("rows")) for name, rows in {
            "null_numbers": F.col("null_headers") * F.col("null_lines"),
            "lost_digits": F.col("lost_headers") + F.col("lost_lines"),
            "null_articles": F.col("null_articles"),
            "nan_images": F.col("nan_images"),
            "article_twins": F.col("article_twins"),
        }.items()])).alias("a")).select("land", "a.accident", "a.rows")


LAND_MONTH_RECONCILIATION_SQL = INVOICE_CTES_SQL + f""",
dated AS (
  SELECT land, {_norm_sql('RECH_NR', 12)} AS number,
         strftime(max(CASE WHEN {_date_sql('AUF_ANLAGE')} <= DATE '{LAST_DATE}' THEN {_date_sql('AUF_ANLAGE')} END), '%Y-%m') AS month
  FROM invoice_headers WHERE RECH_NR IS NOT NULL GROUP BY 1, 2),
parts AS (
  SELECT l.land, d.month, 1 AS raw, CAST(d.number IS NULL AS INT) AS unmatched, 0 AS joined, 0 AS fact,
         l.PREIS * abs(l.MENGE) AS raw_value, 0 AS fact_value
  FROM invoice_lines l LEFT JOIN dated d ON l.land = d.land AND {_norm_sql('l.RECHNUNG', 12)} = d.number
  UNION ALL SELECT land, AUF_ANLAGE[1:7], 0, 0, 1, 0, 0, 0 FROM hl
  UNION ALL SELECT land, AUF_ANLAGE[1:7], 0, 0, 0, 1, 0, PREIS * abs(MENGE) FROM facts)
SELECT land, month, sum(raw) AS raw_lines, sum(unmatched) AS unmatched, sum(joined) AS joined_lines, sum(fact) AS fact_lines,
       coalesce(sum(raw_value), 0) AS raw_value, coalesce(sum(fact_value), 0) AS fact_value
FROM parts GROUP BY 1, 2"""

ARTICLE_RETURN_RATES_SQL = INVOICE_CTES_SQL + f""",
f AS (SELECT *, count(*) OVER g AS group_lines, count(RETOUREART) OVER g / count(*) OVER g AS group_return_rate
      FROM facts WHERE ART_NR <> '' WINDOW g AS (PARTITION BY WG))
SELECT ART_NR, any_value(WG) AS WG, any_value(WG_NAME) AS WG_NAME, count(*) AS lines, count(RETOUREART) AS returned_lines,
       count(RETOUREART) / count(*) AS return_rate, any_value(group_lines) AS group_lines,
       any_value(group_return_rate) AS group_return_rate
FROM f GROUP BY ART_NR HAVING count(*) >= {MIN_LINES}"""

LEGACY_ACCIDENT_COUNTS_SQL = INVOICE_CTES_SQL + f""",
lands AS (SELECT land FROM invoice_headers UNION SELECT land FROM invoice_lines),
raw AS (SELECT h.RECH_NR AS number, h.land FROM invoice_headers h
        WHERE {_date_sql('h.AUF_ANLAGE')} BETWEEN DATE '2023-01-01' AND DATE '{LAST_DATE}'),
numbers AS (SELECT * FROM raw UNION ALL SELECT RECHNUNG, land FROM invoice_lines),
blank AS (SELECT Thumbnail FROM feed_parsed WHERE ProdIndex IS NULL ORDER BY feed, line_no LIMIT 1),
twins AS (SELECT {_trim_sql('NUMMER')} AS a, count(DISTINCT NUMMER) - 1 AS n FROM articles GROUP BY 1)
SELECT land, 'null_numbers' AS accident, (SELECT count(*) FROM raw r JOIN invoice_lines l ON r.land = l.land
  WHERE r.land = lands.land AND r.number IS NULL AND l.RECHNUNG IS NULL) AS rows FROM lands
UNION ALL SELECT land, 'lost_digits', (SELECT count(*) FROM numbers n WHERE n.land = lands.land
  AND replace(number, '.0', '') <> regexp_replace(number, '\\.0+$', '')) FROM lands
UNION ALL SELECT land, 'null_articles', (SELECT count(*) FROM hl WHERE hl.land = lands.land AND ART_NR IS NULL
  AND EXISTS (SELECT 1 FROM blank WHERE Thumbnail IS NOT NULL)) FROM lands
UNION ALL SELECT land, 'nan_images', (SELECT count(*) FROM hl WHERE hl.land = lands.land AND ART_NR IS NOT NULL
  AND Thumbnail IS NULL) FROM lands
UNION ALL SELECT land, 'article_twins', (SELECT coalesce(sum(n), 0) FROM hl JOIN twins ON a = ART_NR
  WHERE hl.land = lands.land) FROM lands"""
