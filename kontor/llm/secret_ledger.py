"""Secrets in every version of every file, scanning each content once.

Every version of a text is addressed by the SHA-256 of its content (a blob). A
ledger remembers which blob was scanned with which version of which rule;
``scan`` reads only the pairs it lacks. Findings belong to blobs and are joined
back to all paths that hold them, so a secret copied into thousands of files is
found by one scan and reported for each file. Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind: (rule version, pattern, least characters, group that they count in).
# Assigned values are matched first and measured afterwards: a short value
# still uses up its text. The other two are runs, whose length the pattern asks.
RULES = {
    "assign": (1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               12, 1),
    "access": (1, r"AKIA[A-Z0-9]{14,}", 18, 0),
    "hex": (1, r"[0-9a-f]{16,}", 16, 0),
}
LEDGER = "blob string, kind string, version int"
SPANS = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def blobs(versions: DataFrame) -> DataFrame:
    """doc_id and the address of its content, for all versions."""
    text = F.coalesce("text", F.lit(""))
    return versions.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))


def _spans(kind: str) -> Column:
    """Matches of one rule in ``text`` as code point ranges, in order.

    The text between matches and the matches alternate, so their lengths give
    every position.
    """
    _, pattern, least, group = RULES[kind]
    pattern = F.lit(pattern)
    rank = list(RULES).index(kind)
    parts = F.zip_with(
        F.split("text", pattern, -1),
        F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
                     F.regexp_extract_all("text", pattern, F.lit(group)).alias("value")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(m["hit"]), F.lit(0)).alias("hit"),
                                F.coalesce(F.length(m["value"]), F.lit(0)).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(acc, p):
        begin = acc["at"] + p["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + p["hit"]).alias("stop"),
                        F.lit(kind).alias("kind"))
        return F.struct(
            (begin + p["hit"]).alias("at"),
            F.when(p["value"] >= least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda acc: acc["found"])
    return F.when(F.col("text").rlike(RULES[kind][1]), found).otherwise(F.array().cast(SPANS))


def scan(addressed: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Findings (blob, kind, version, spans) of all blob and rule-version pairs
    that ``ledger`` lacks, one row per pair; pairs without a finding come with
    no spans, so that appending the rows to the ledger marks them as scanned."""
    unseen = addressed.groupBy("blob").agg(F.first("text").alias("text"))
    due = {kind: F.lit(True) for kind in RULES}
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("done"))
        current = {k: F.struct(F.lit(k).alias("kind"), F.lit(RULES[k][0]).alias("version")) for k in RULES}
        due = {k: ~F.coalesce(F.array_contains("done", current[k]), F.lit(False)) for k in RULES}
        # Contents that are scanned in full are left out before their text is gathered.
        seen = done.where(reduce(Column.__and__, [F.array_contains("done", c) for c in current.values()]))
        unseen = (addressed.join(seen, "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text"))
                  .join(done, "blob", "left"))
    pairs = F.array(*[
        F.when(due[k], F.struct(F.lit(k).alias("kind"), F.lit(RULES[k][0]).alias("version"), _spans(k).alias("spans")))
        for k in RULES])
    return (unseen.select("blob", F.explode(pairs).alias("pair")).where("pair is not null")
            .select("blob", "pair.*"))


def report(addressed: DataFrame, findings: DataFrame) -> DataFrame:
    """Every path with what its content holds, also where that is nothing.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    listed spans) and spans (``kind:start:end``, by start, comma-joined).
    """
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    held = (findings.where(F.size("spans") > 0).groupBy("blob")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (addressed.select("doc_id", "blob").join(held, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
            .select("doc_id", *map(count, RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, against an empty ledger."""
    addressed = blobs(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return report(addressed, scan(addressed))
