"""The streamed fact table does not depend on how its input arrives."""

from pyspark.sql import functions as F

from kontor.plans.invoice import INVOICE_FACTS_SQL
from kontor.sources.tables import SCHEMAS, read_table
from kontor.streaming.facts import append_new_facts
from tests.oracle import assert_same


def test_late_headers_redelivery_and_restarts(spark, small_dir, tmp_path):
    headers, lines = (read_table(spark, small_dir, f"invoice_{kind}") for kind in ("headers", "lines"))
    rest = [read_table(spark, small_dir, name) for name in ("articles", "product_groups", "feed_lines")]

    def arrive(df, kind):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{kind}")

    def run():
        streams = [spark.readStream.schema(SCHEMAS[f"invoice_{kind}"]).parquet(f"{tmp_path}/{kind}")
                   for kind in ("headers", "lines")]
        return append_new_facts(*streams, *rest, f"{tmp_path}/facts", f"{tmp_path}/checkpoint")

    half = F.col("rec_no") % 2 == 0
    arrive(headers.where(half), "headers")
    arrive(lines.where(~half), "lines")
    first = run().count()
    stored = {path.name for path in (tmp_path / "facts").rglob("*.parquet")}
    arrive(headers.where(~half), "headers")
    arrive(headers.where(half), "headers")
    arrive(lines, "lines")
    facts = run()
    assert 0 < first < facts.count()
    assert stored < {path.name for path in (tmp_path / "facts").rglob("*.parquet")}
    assert_same(facts, small_dir, INVOICE_FACTS_SQL)
    # Waiting rows take little more room than they did on arrival.
    arrived, kept = (sum(path.stat().st_size for name in names for path in (tmp_path / name).rglob("*") if path.is_file())
                     for names in (("headers", "lines"), ("checkpoint",)))
    assert kept < 2 * arrived
