"""The customer master kept current by a stream, over stops, replays and compactions."""

import random

import pytest
from pyspark.sql import functions as F

from kontor.plans.customers import BASE_DAY, apply_customer_changes, extract_of
from kontor.sources.changelog import ChangeLogTable
from kontor.sources.tables import read_table
from kontor.streaming.changes import CustomerChangeStream
from tests.oracle import canon_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_any_batches_and_restarts_give_the_applied_table(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    changes = read_table(spark, data_dir, "change_records")
    base = extract_of(read_table(spark, data_dir, "customer_extracts"), BASE_DAY)
    names = [r.file_name for r in changes.select("file_name").distinct().orderBy(F.xxhash64("file_name")).collect()]
    waves = [names[k::3] for k in range(3)]
    for k, wave in enumerate(waves):
        changes.where(F.col("file_name").isin(wave)).coalesce(2).write.mode("append").parquet(f"{tmp_path}/landing")
        # A new job each time, as after a stop.
        job = CustomerChangeStream(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint",
                                   max_files_per_trigger=1, ranges=8, compact_after=3)
        job.run_available(base if k == 0 else base.limit(0))
    want = canon_rows(apply_customer_changes(spark, data_dir).collect())
    assert canon_rows(job.current().collect()) == want
    last = job.table.waiting()[-1:] or [99]
    job.apply_batch(changes.where(F.col("file_name").isin(waves[0])), last[0] + 1)
    job.apply_batch(changes.where(F.col("file_name").isin(waves[0])), last[0] + 1)
    assert canon_rows(job.current().collect()) == want
    job.table.compact()
    assert not job.table.waiting() and canon_rows(job.current().collect()) == want


SCHEMA = "k long, seq long, v string"


def latest(rows):
    return rows.groupBy("k").agg(F.max(F.struct("seq", "v")).alias("m")).select("k", "m.seq", "m.v")


def test_a_small_batch_writes_few_rows_and_few_ranges(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), SCHEMA, ["k"], latest, ranges=40)
    assert table.create(spark.range(5000).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("seq"), F.lit("old").alias("v")))
    assert not table.create(spark.createDataFrame([], SCHEMA))
    before = {str(p) for p in tmp_path.glob("base/v=*/range=*/*.parquet")}
    assert len(before) == 40
    table.add(spark.createDataFrame([(7, 1, "new"), (7, 2, "newer"), (9000, 1, "new")], SCHEMA), 0)
    assert spark.read.parquet(f"{tmp_path}/changes/v=0").count() == 2
    want = {k: "old" for k in range(5000)} | {7: "newer", 9000: "new"}
    assert {r.k: r.v for r in table.rows().collect()} == want
    written = table.compact()
    after = {str(p) for p in tmp_path.glob("base/v=*/range=*/*.parquet")}
    assert 1 <= len(written) <= 2 and before < after and len(after - before) == len(written)
    assert {r.k: r.v for r in table.rows().collect()} == want and table.compact() == []


def test_a_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    table = ChangeLogTable(spark, str(tmp_path), SCHEMA, ["k"], latest, ranges=4)
    table.create(spark.createDataFrame([(k, 0, "old") for k in range(20)], SCHEMA))
    r, want = random.Random(4), {k: (0, "old") for k in range(20)}
    for batch in range(5):
        rows = [(r.randrange(30), r.randrange(9), f"b{batch}") for _ in range(6)]
        table.add(spark.createDataFrame(rows, SCHEMA), batch)
        for k, seq, v in rows:
            want[k] = max(want.get(k, (-1, "")), (seq, v))
        if batch == 2:
            with monkeypatch.context() as stopped:
                stopped.setattr(table, "_commit", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    table.compact()
        if batch == 3:
            table.compact()
        assert {a.k: (a.seq, a.v) for a in table.rows().collect()} == want
