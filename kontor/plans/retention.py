"""How long customers stay silent between orders, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.text import norm, valid_order_date
from kontor.plans.invoice import CUSTOMER_WIDTH, _date_sql, _norm_sql
from kontor.sources.tables import read_table

AS_OF = "2024-12-31"


def whole_months(start: F.Column, end: F.Column) -> F.Column:
    """Calendar months from ``start`` to ``end``; one less while the day of the month is not reached.

    Unlike ``months_between``, the last days of two months don't make a whole month by themselves.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
            - (F.day(end) < F.day(start)).cast("int"))


def order_days(headers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each customer's distinct order days up to ``as_of``: land, NUMMER, day. Credit notes are no orders."""
    number = norm(F.substring("VERWEIS", 3, 10), CUSTOMER_WIDTH)
    orders = headers.where(~F.col("TYP").eqNullSafe("G")).select(
        "land", number.alias("NUMMER"), valid_order_date(F.col("AUF_ANLAGE")).alias("day"))
    return orders.where(F.col("NUMMER").isNotNull() & (F.col("day") <= F.lit(as_of).cast("date"))).distinct()


def silences(days: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per land and length in months: silences still open, ended by an order, and at least that long.

    A customer's window holds a row per day at most, however many invoices a shared cash-sale number has.
    """
    following = F.lead("day").over(Window.partitionBy("land", "NUMMER").orderBy("day"))
    each = days.withColumn("following", following).select(
        "land", whole_months(F.col("day"), F.coalesce("following", F.lit(as_of).cast("date"))).alias("months"), "following")
    lengths = each.groupBy("land", "months").agg(
        F.count_if(F.col("following").isNull()).alias("customers"), F.count("following").alias("came_back"))
    longer = Window.partitionBy("land").orderBy(F.desc("months"))
    reached = F.sum(F.col("customers") + F.col("came_back")).over(longer)
    return lengths.withColumn("reached", reached).withColumn("came_back_share", F.col("came_back") / F.col("reached"))


def customer_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by months since their last order, with how many came back after as long a silence."""
    return silences(order_days(read_table(spark, data_dir, "invoice_headers")))


CUSTOMER_REACTIVATION_SQL = f"""
WITH o AS (
  SELECT DISTINCT land, {_norm_sql('substr(VERWEIS, 3, 10)', CUSTOMER_WIDTH)} AS NUMMER, {_date_sql('AUF_ANLAGE')} AS day
  FROM invoice_headers WHERE TYP IS DISTINCT FROM 'G'),
s AS (SELECT land, day, lead(day) OVER (PARTITION BY land, NUMMER ORDER BY day) AS following
      FROM o WHERE NUMMER IS NOT NULL AND day <= DATE '{AS_OF}'),
m AS (SELECT land, following, datediff('month', day, coalesce(following, DATE '{AS_OF}'))
             - CASE WHEN day(coalesce(following, DATE '{AS_OF}')) < day(day) THEN 1 ELSE 0 END AS months FROM s),
g AS (SELECT land, months, count(*) - count(following) AS customers, count(following) AS came_back FROM m GROUP BY 1, 2)
SELECT a.land, a.months, a.customers, a.came_back, sum(b.customers + b.came_back) AS reached,
       a.came_back / sum(b.customers + b.came_back) AS came_back_share
FROM g a JOIN g b ON b.land = a.land AND b.months >= a.months GROUP BY 1, 2, 3, 4"""
