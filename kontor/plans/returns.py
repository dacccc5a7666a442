"""Returned goods: credits against arrivals, delays, and reasons over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.text import LAST_DATE, norm, strip_ws, valid_order_date
from kontor.plans.invoice import INVOICE_CTES_SQL, INVOICE_WIDTH, _date_sql, _norm_sql, _trim_sql, invoice_facts
from kontor.session import scratch_dir
from kontor.sources.tables import read_table

ITEM = ["land", "RECHNUNG", "ART_NR"]


def named(rows: DataFrame) -> F.Column:
    """Whether a credit or receipt has both an invoice and an article number."""
    return F.coalesce((strip_ws(rows["RECHNUNG"]) != "") & (strip_ws(rows["ART_NR"]) != ""), F.lit(False))


def booked(rows: DataFrame) -> DataFrame:
    """The rows with both numbers, in the form that the fact table gives them."""
    return rows.where(named(rows)).withColumns({"RECHNUNG": norm(F.col("RECHNUNG"), INVOICE_WIDTH), "ART_NR": strip_ws(F.col("ART_NR"))})


def reconcile_returns(credits: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per invoice and article that was credited or came back.

    Both sides are added up in one grouping, so nothing is joined and a frequent article is
    summed where it lies before it moves.
    """
    pieces = F.coalesce(F.abs("MENGE"), F.lit(0))
    credited = booked(credits).select(
        *ITEM, pieces.alias("credited"), F.coalesce(F.abs("PREIS") * pieces, F.lit(0)).cast("decimal(38,2)").alias("value"),
        F.lit(True).alias("credit"))
    arrived = booked(receipts).select(
        *ITEM, F.col("MENGE").alias("arrived"), valid_order_date(F.col("EINGANG")).alias("day"), F.lit(True).alias("receipt"))
    sums = credited.unionByName(arrived, allowMissingColumns=True).groupBy(*ITEM).agg(
        F.coalesce(F.sum("credited"), F.lit(0)).alias("credited"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("credited_value"),
        F.coalesce(F.sum("arrived"), F.lit(0)).alias("arrived"), F.min("day").alias("first_arrival"),
        F.max("credit").alias("credit"), F.max("receipt").alias("receipt"))
    status = (F.when(F.col("receipt").isNull(), "no_goods").when(F.col("credit").isNull(), "no_credit")
              .when(F.col("arrived") < F.col("credited"), "short").when(F.col("arrived") > F.col("credited"), "excess")
              .otherwise("complete"))
    return sums.select(*ITEM, "credited", "credited_value", "arrived", "first_arrival", status.alias("status"))


def return_reconciliation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Credits without goods and goods without credit, per invoice and article.

    Rows that name no invoice or no article can't be matched. They are stored under ``quarantine_dir``
    (by default a fresh folder under the session's shared checkpoint folder), credits and receipts apart.
    """
    credits = read_table(spark, data_dir, "invoice_lines").where("RETOUREART IS NOT NULL").dropDuplicates(["land", "rec_no"])
    receipts = read_table(spark, data_dir, "return_receipts").dropDuplicates(["receipt_no"])
    folder = quarantine_dir or scratch_dir(spark, "unnamed-returns")
    for name, rows in (("credits", credits), ("receipts", receipts)):
        rows.where(~named(rows)).write.mode("overwrite").parquet(f"{folder}/{name}")
    return reconcile_returns(credits, receipts)


def return_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to the arrival of returned goods, per land and product group."""
    returned = invoice_facts(spark, data_dir).where("RETOUREART IS NOT NULL")
    # Distinct days only, so that an item's receipts stay few and no returned line is doubled.
    arrivals = booked(read_table(spark, data_dir, "return_receipts")).groupBy(*ITEM).agg(
        F.collect_set(valid_order_date(F.col("EINGANG"))).alias("days"))
    ordered = F.to_date("AUF_ANLAGE")
    arrival = F.array_min(F.filter("days", lambda day: day >= ordered))
    delays = returned.join(arrivals, ITEM, "left").withColumn("delay", F.date_diff(arrival, ordered))
    return delays.groupBy("land", "WG").agg(
        F.max("WG_NAME").alias("WG_NAME"), F.count(F.lit(1)).alias("returned_lines"), F.count("delay").alias("arrived_lines"),
        *[F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY delay) AS INT)").alias(name)
          for share, name in ((0.5, "median_days"), (0.9, "p90_days"))])


def return_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns by reason per land, product group and month, beside the same month a year before.

    The facts are counted once; each count then stands for its own month and for the one a year later.
    """
    month = F.substring("AUF_ANLAGE", 1, 7)
    counts = invoice_facts(spark, data_dir).groupBy("land", "WG", month.alias("month"), "RETOUREGRD").agg(
        F.max("WG_NAME").alias("WG_NAME"), F.count(F.lit(1)).alias("n"), F.count("RETOUREART").alias("back"))
    year_later = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), 12), "yyyy-MM")
    uses = counts.withColumn("use", F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(False).alias("earlier")), F.struct(year_later.alias("month"), F.lit(True).alias("earlier")))))

    def total(column: str, earlier: bool) -> F.Column:
        return F.sum(F.when(F.col("use.earlier") == earlier, F.col(column)).otherwise(0))

    reasons = uses.groupBy("land", "WG", F.col("use.month").alias("month"), "RETOUREGRD").agg(
        F.max("WG_NAME").alias("WG_NAME"), total("back", False).alias("returned_lines"), total("n", False).alias("n"),
        total("back", True).alias("prev_returned_lines"), total("n", True).alias("prev_n"))
    # A group's rows here are its reasons in one month.
    group = Window.partitionBy("land", "WG", "month")
    placed = reasons.withColumns({"lines": F.sum("n").over(group), "prev_lines": F.sum("prev_n").over(group)})
    return placed.where("lines > 0 AND (returned_lines > 0 OR prev_returned_lines > 0)").select(
        "land", "WG", "WG_NAME", "month", "RETOUREGRD", "returned_lines", "lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"), "prev_returned_lines", "prev_lines",
        F.try_divide("prev_returned_lines", "prev_lines").alias("prev_return_rate"))


_DAY_SQL = f"(CASE WHEN {_date_sql('EINGANG')} <= DATE '{LAST_DATE}' THEN {_date_sql('EINGANG')} END)"
_NAMED_SQL = f"{_trim_sql('RECHNUNG')} <> '' AND {_trim_sql('ART_NR')} <> ''"
_ITEM_SQL = f"land, {_norm_sql('RECHNUNG', INVOICE_WIDTH)} AS RECHNUNG, {_trim_sql('ART_NR')} AS ART_NR"

RETURN_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT {_ITEM_SQL}, sum(abs(MENGE)) AS pieces, sum(abs(PREIS) * abs(MENGE)) AS worth
  FROM (SELECT DISTINCT * FROM invoice_lines WHERE RETOUREART IS NOT NULL) WHERE {_NAMED_SQL} GROUP BY 1, 2, 3),
r AS (
  SELECT {_ITEM_SQL}, sum(MENGE) AS pieces, min({_DAY_SQL}) AS day
  FROM (SELECT DISTINCT * FROM return_receipts) WHERE {_NAMED_SQL} GROUP BY 1, 2, 3)
SELECT land, RECHNUNG, ART_NR, coalesce(c.pieces, 0) AS credited, coalesce(c.worth, 0) AS credited_value,
       coalesce(r.pieces, 0) AS arrived, r.day AS first_arrival,
       CASE WHEN r.land IS NULL THEN 'no_goods' WHEN c.land IS NULL THEN 'no_credit'
            WHEN coalesce(r.pieces, 0) < coalesce(c.pieces, 0) THEN 'short'
            WHEN coalesce(r.pieces, 0) > coalesce(c.pieces, 0) THEN 'excess' ELSE 'complete' END AS status
FROM c FULL JOIN r USING (land, RECHNUNG, ART_NR)"""

RETURN_DELAYS_SQL = INVOICE_CTES_SQL + f""",
r AS (SELECT {_ITEM_SQL}, {_DAY_SQL} AS day FROM return_receipts WHERE {_NAMED_SQL}),
f AS (SELECT *, row_number() OVER () AS id FROM facts WHERE RETOUREART IS NOT NULL),
d AS (SELECT f.id, any_value(f.land) AS land, any_value(f.WG) AS WG, any_value(f.WG_NAME) AS WG_NAME,
             min(r.day - CAST(f.AUF_ANLAGE AS DATE)) AS delay
      FROM f LEFT JOIN r ON r.land = f.land AND r.RECHNUNG = f.RECHNUNG AND r.ART_NR = f.ART_NR AND r.day >= CAST(f.AUF_ANLAGE AS DATE)
      GROUP BY f.id)
SELECT land, WG, any_value(WG_NAME) AS WG_NAME, count(*) AS returned_lines, count(delay) AS arrived_lines,
       quantile_disc(delay, 0.5) AS median_days, quantile_disc(delay, 0.9) AS p90_days
FROM d GROUP BY land, WG"""

RETURN_REASON_TREND_SQL = INVOICE_CTES_SQL + """,
f AS (SELECT *, AUF_ANLAGE[1:7] AS month, (CAST(AUF_ANLAGE[1:4] AS INT) + 1) || AUF_ANLAGE[5:7] AS next_year FROM facts),
t AS (SELECT land, WG, month, any_value(next_year) AS next_year, any_value(WG_NAME) AS WG_NAME, count(*) AS lines FROM f GROUP BY 1, 2, 3),
b AS (SELECT land, WG, month, next_year, RETOUREGRD, count(*) AS back FROM f WHERE RETOUREART IS NOT NULL GROUP BY ALL),
k AS (SELECT land, WG, month, RETOUREGRD FROM b UNION SELECT land, WG, next_year, RETOUREGRD FROM b)
SELECT k.land, k.WG, t.WG_NAME, k.month, k.RETOUREGRD, coalesce(b.back, 0) AS returned_lines, t.lines,
       coalesce(b.back, 0) / t.lines AS return_rate, coalesce(pb.back, 0) AS prev_returned_lines, coalesce(p.lines, 0) AS prev_lines,
       CASE WHEN p.lines > 0 THEN coalesce(pb.back, 0) / p.lines END AS prev_return_rate
FROM k JOIN t ON t.land = k.land AND t.WG IS NOT DISTINCT FROM k.WG AND t.month = k.month
LEFT JOIN t p ON p.land = k.land AND p.WG IS NOT DISTINCT FROM k.WG AND p.next_year = k.month
LEFT JOIN b ON b.land = k.land AND b.WG IS NOT DISTINCT FROM k.WG AND b.month = k.month AND b.RETOUREGRD IS NOT DISTINCT FROM k.RETOUREGRD
LEFT JOIN b pb ON pb.land = k.land AND pb.WG IS NOT DISTINCT FROM k.WG AND pb.next_year = k.month
  AND pb.RETOUREGRD IS NOT DISTINCT FROM k.RETOUREGRD"""
