"""Stored results stay whole over reruns and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from kontor.plans import customers, quality
from kontor.sources.tables import read_table
from kontor.streaming.changes import CHANGE_FILE_SUMMARY_SQL, ChangeFileSummaryStream
from tests.oracle import assert_same, canon_rows


def test_history_is_the_same_after_reruns(spark, small_dir, tmp_path):
    extracts = read_table(spark, small_dir, "customer_extracts")
    path = f"{tmp_path}/history"
    want = customers.change_history(extracts)

    def stored():
        return canon_rows(spark.read.parquet(path).select(*want.columns).collect())

    customers.append_change_history(extracts.where(F.col("extract_day") < "2024-12-30"), path)
    customers.append_change_history(extracts, path, since="2024-12-30")
    assert stored() == canon_rows(want.collect())
    customers.append_change_history(extracts, path)
    assert stored() == canon_rows(want.collect())

    # A corrected last extract that equals the day before takes its changes back.
    last = dt.date(2024, 12, 31)
    same = extracts.where(F.col("extract_day") == "2024-12-30").withColumn("extract_day", F.lit(last))
    corrected = extracts.where(F.col("extract_day") < last).unionByName(same)
    customers.append_change_history(corrected, path, since="2024-12-31")
    assert stored() == canon_rows(want.where(F.col("extract_day") < last).collect())


def test_quarantine_and_passing_rows_are_all_rows(spark, odd_dir, tmp_path):
    headers = read_table(spark, odd_dir, "invoice_headers")
    quality.write_quarantine(headers, quality.check_headers(headers), f"{tmp_path}/passed", f"{tmp_path}/held")
    passed, held = spark.read.parquet(f"{tmp_path}/passed"), spark.read.parquet(f"{tmp_path}/held")
    failing = {(r.land, r.rec_no) for r in quality.header_quarantine(spark, odd_dir).collect()}
    rows = canon_rows(headers.collect())
    assert failing and {(r.land, r.rec_no) for r in held.select("land", "rec_no").collect()} == failing
    assert canon_rows(passed.select(*headers.columns).collect()) == canon_rows(
        r for r in headers.collect() if (r.land, r.rec_no) not in failing)
    assert set(canon_rows(held.select(*headers.columns).collect())) <= set(rows)


def test_file_summary_continues_after_a_restart(spark, small_dir, tmp_path):
    changes = read_table(spark, small_dir, "change_records")
    landing = f"{tmp_path}/landing"
    for wave in (0, 1):
        changes.where(F.col("change_id") % 2 == wave).coalesce(1).write.mode("append").parquet(landing)
        job = ChangeFileSummaryStream(spark, landing, f"{tmp_path}/store", f"{tmp_path}/checkpoint")
        job.run_available()
    job.run_available()
    assert_same(job.summary(), small_dir, CHANGE_FILE_SUMMARY_SQL)
