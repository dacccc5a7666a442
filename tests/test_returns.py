"""Returned goods and silent customers, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from kontor.plans.retention import order_days, silences
from kontor.plans.returns import reconcile_returns, return_reconciliation


def test_credits_meet_arrivals(spark):
    credits = spark.createDataFrame(
        [("F01", "7.0", " A ", -2, Decimal("-5.00")), ("F01", "000000000007", "A", 1, Decimal("5.00")),
         ("F01", "8", "A", 1, None), ("F01", "8", "a", None, Decimal("1.00")), ("F01", None, "A", 9, None), ("F01", "9", " ", 9, None)],
        "land string, RECHNUNG string, ART_NR string, MENGE long, PREIS decimal(12,2)")
    receipts = spark.createDataFrame(
        [("F01", "7", "A", 1, "2024/3/9"), ("F01", "7", "A", 1, "2024/02/30"), ("F02", "7", "A", 3, "0000/00/00"), ("F01", "8", "A", 2, None)],
        "land string, RECHNUNG string, ART_NR string, MENGE long, EINGANG string")
    got = {(r.land, r.RECHNUNG[-1], r.ART_NR): tuple(r)[3:] for r in reconcile_returns(credits, receipts).collect()}
    assert got == {
        ("F01", "7", "A"): (3, Decimal(15), 2, dt.date(2024, 3, 9), "short"),
        ("F02", "7", "A"): (0, Decimal(0), 3, None, "no_credit"),
        ("F01", "8", "A"): (1, Decimal(0), 2, None, "excess"),
        ("F01", "8", "a"): (0, Decimal(0), 0, None, "no_goods")}


def test_unnamed_returns_are_kept(spark, odd_dir, tmp_path):
    return_reconciliation(spark, odd_dir, str(tmp_path))
    receipts = spark.read.parquet(f"{odd_dir}/return_receipts.parquet").dropDuplicates(["receipt_no"])
    held = spark.read.parquet(f"{tmp_path}/receipts")
    assert held.count() == receipts.where("coalesce(trim(RECHNUNG), '') = '' OR coalesce(trim(ART_NR), '') = ''").count() > 0
    assert spark.read.parquet(f"{tmp_path}/credits").where("RETOUREART IS NULL").isEmpty()


def test_silences(spark):
    rows = [("F01", "KD000000000100", "R", day) for day in ("2024/1/31", "2024/02/29", "2024/2/29", "2024/10/31", "2025/01/01")]
    rows += [("F01", "KD000000000200", "R", "2024/12/31"), ("F01", "KD000000000200", "G", "2024/01/01"), ("F01", None, "R", "2024/01/01")]
    headers = spark.createDataFrame(rows, "land string, VERWEIS string, TYP string, AUF_ANLAGE string")
    got = {r.months: tuple(r)[2:] for r in silences(order_days(headers)).collect()}
    assert got == {0: (1, 1, 4, 0.25), 2: (1, 0, 2, 0.0), 8: (0, 1, 1, 1.0)}
