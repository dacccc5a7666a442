"""Approximate and similarity jobs: distinct customers, value quantiles, heavy
articles, near-duplicate articles and customer duplicate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.text import WHITESPACE_SQL, nfc_fold, strip_ws
from kontor.operators.dedup import first_per_key
from kontor.operators.graph import components
from kontor.operators.similarity import similar_pairs, token_set
from kontor.plans.invoice import prepare_headers
from kontor.sources.tables import read_table

HEAVY_SHARE = 0.01
NEAR_DUPLICATE = 0.8
CLUSTER_DAY = "2024-12-31"


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customers per land and month, by HyperLogLog++ (1% rsd)."""
    headers = prepare_headers(read_table(spark, data_dir, "invoice_headers")).where(F.col("NUMMER").isNotNull())
    return headers.groupBy("land", F.substring("AUF_ANLAGE", 1, 7).alias("month")).agg(
        F.approx_count_distinct("NUMMER", 0.01).cast("double").alias("customers"))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line values per land (rank error <= n/10000)."""
    lines = read_table(spark, data_dir, "invoice_lines").where(
        F.col("PREIS").isNotNull() & F.col("MENGE").isNotNull())
    value = (F.col("PREIS") * F.abs(F.col("MENGE"))).cast("double")
    q = lines.groupBy("land").agg(F.percentile_approx(value, [0.5, 0.9, 0.99], 10000).alias("q"))
    return q.select("land", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_articles(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Articles with at least ``share`` of their land's lines.

    Counting per (land, article) is combined map-side, so each task ships at
    most one row per article it saw; the result is exact, which meets any
    approximation bound, and costs no more than a sketch would.
    """
    lines = read_table(spark, data_dir, "invoice_lines").select("land", strip_ws(F.col("ART_NR")).alias("ART_NR"))
    lines = lines.where(F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    per = lines.groupBy("land", "ART_NR").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("land").agg(F.sum("lines").alias("_n"))
    return per.join(totals, "land").where(F.col("lines") >= F.col("_n") * share).select(
        "land", "ART_NR", F.col("lines").cast("double").alias("lines"))


def article_texts(articles: DataFrame) -> DataFrame:
    """One row per trimmed article number with the description of its lowest rec_no row."""
    arts = articles.select(strip_ws(F.col("NUMMER")).alias("ART_NR"), "rec_no", "BEZEICHNG").where(
        F.col("ART_NR").isNotNull() & (F.col("ART_NR") != ""))
    return first_per_key(arts, ["ART_NR"], ["rec_no"]).select("ART_NR", "BEZEICHNG")


def near_duplicate_articles(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE) -> DataFrame:
    """Article pairs whose description token sets have Jaccard similarity >= 0.8."""
    texts = article_texts(read_table(spark, data_dir, "articles")).where(
        F.col("BEZEICHNG").isNotNull() & (F.col("BEZEICHNG") != ""))
    items = texts.select("ART_NR", token_set(F.col("BEZEICHNG")).alias("tokens"))
    pairs = similar_pairs(items, "ART_NR", "tokens", threshold)
    return pairs.select(F.col("a").alias("art_a"), F.col("b").alias("art_b"), "similarity")


def customer_links(extract: DataFrame) -> DataFrame:
    """(NUMMER, key) link rows: normalised e-mail, or folded name with postcode."""
    rows = extract.where(F.col("NUMMER").isNotNull())
    email = F.lower(strip_ws(F.col("EMAIL")))
    by_mail = rows.select("NUMMER", F.concat(F.lit("e:"), email).alias("key")).where(
        email.isNotNull() & (email != ""))
    by_name = rows.where(F.col("NAME").isNotNull() & F.col("PLZ").isNotNull()).select(
        "NUMMER", F.concat(F.lit("n:"), nfc_fold(F.col("NAME")), F.lit("\u0000"), F.col("PLZ")).alias("key"))
    return by_mail.unionByName(by_name)


def customer_duplicate_clusters(spark: SparkSession, data_dir: str, day: str = CLUSTER_DAY) -> DataFrame:
    """Customer numbers of one person, chained through shared e-mails or name and postcode."""
    from kontor.session import ship_package

    ship_package(spark)
    ext = read_table(spark, data_dir, "customer_extracts").where(F.col("extract_day") == F.lit(day).cast("date"))
    comp = components(customer_links(ext), "NUMMER", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "NUMMER", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


APPROX_HEAVY_ARTICLES_SQL = f"""
WITH l AS (SELECT land, trim(ART_NR, {WHITESPACE_SQL}) AS ART_NR FROM invoice_lines),
p AS (SELECT land, ART_NR, count(*) AS n FROM l WHERE ART_NR IS NOT NULL AND ART_NR <> '' GROUP BY 1, 2),
t AS (SELECT land, sum(n) AS total FROM p GROUP BY 1)
SELECT p.land, p.ART_NR, CAST(p.n AS DOUBLE) AS lines FROM p JOIN t USING (land) WHERE p.n >= t.total * {HEAVY_SHARE}"""
