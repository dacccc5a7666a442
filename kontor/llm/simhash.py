"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles. Two texts are linked when their fingerprints differ in few
bits. The fingerprint is cut into segments; of two linked fingerprints, at
least one segment differs in very few bits. So every segment value is looked up
together with its small Hamming ball, and complete distances are checked on
what the tables return.

Texts with equal fingerprints are one node from the start. Fingerprints are
first linked to a few hubs of their segment buckets, and the search then asks
only for links between groups that are still apart: a group of many thousand
near copies costs about as many links as it has members, not their square,
and the components come out the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.labelled import digest
from kontor.operators.graph import components
from kontor.session import checkpoint_root, ship_package

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: ASCII letters in lower case, words split at white
    space, shingles of ``shingle`` words joined by a space, repeats included. A
    shorter text is one shingle; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())),
                         dtype=">u8", count=n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp, text_sha256) for every row; fp is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in b["text"]), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b["doc_id"].cast(pa.int64()), pa.array(fps.view(np.int64)), b["text_sha256"]],
                                             ["doc_id", "fp", "text_sha256"])

    return docs.select("doc_id", "text", digest(F.col("text")).alias("text_sha256")).mapInArrow(
        run, "doc_id long, fp long, text_sha256 string")


def _segments(segments: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment; the first ones are the widest."""
    cuts = [round(i * BITS / segments) for i in range(segments + 1)]
    return sorted(((a, b - a) for a, b in zip(cuts, cuts[1:])), key=lambda s: -s[1])


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with up to ``radius`` of them set."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << i for m in masks for i in range(width)}
    return sorted(masks)


def _lookups(fp: F.Column, segments: int, distance: int, probe: bool) -> F.Column:
    """(segment, value) pairs under which a fingerprint is stored or searched.

    If no segment differed by at most its radius here, the whole would differ
    by more than ``distance`` bits.
    """
    least, spare = divmod(distance, segments)
    found = []
    for k, (low, width) in enumerate(_segments(segments)):
        radius = least if k <= spare else least - 1
        if radius < 0:
            continue
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        for mask in _ball(width, radius) if probe else [0]:
            found.append(F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(F.lit(mask).cast("long")).alias("value")))
    return F.explode(F.array(*found))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3,
                    hubs: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id, text_sha256 and component for every row.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included, and ``component`` a number that names the component even if all ids in it
    are missing. Texts without words share fingerprint zero and are linked like
    any other. Rows with a null ``doc_id`` take part; a component of only such
    rows has a null id. Fewer ``segments`` mean more lookups and fewer false
    candidates: log2 of the number of distinct texts should stay near the width
    of a segment.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    # Fingerprints name the nodes: ids may be missing or repeated.
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).withColumn("id", F.col("fp")).checkpoint()

    stored = nodes.select("id", "fp", _lookups(F.col("fp"), segments, distance, probe=False).alias("at"))
    stored = stored.select("id", "fp", "at.segment", "at.value")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("hub.fp"))) <= distance
    centres = stored.groupBy("segment", "value").agg(F.array_distinct(F.array(*[
        F.min_by(F.struct("id", "fp"), F.xxhash64("id", F.lit(i))) for i in range(hubs)])).alias("hubs"))
    stars = (stored.join(centres.where(F.size("hubs") > 0), ["segment", "value"])
             .select("id", "fp", F.explode("hubs").alias("hub")).where(near & (F.col("id") != F.col("hub.id")))
             .select(F.col("id").alias("item"), F.col("hub.id").alias("key")).distinct())
    grouped = _merge(nodes, stars)

    left = grouped.select("id", "fp", "component", _lookups(F.col("fp"), segments, distance, probe=True).alias("at"))
    left = left.select("id", "fp", "component", "at.segment", "at.value").alias("a")
    right = grouped.select("id", "fp", "component", _lookups(F.col("fp"), segments, distance, probe=False).alias("at"))
    right = right.select("id", "fp", "component", "at.segment", "at.value").alias("b")
    links = left.join(right, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.value") == F.col("b.value"))
                      & (F.col("a.component") < F.col("b.component"))
                      & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance))
    across = links.select(F.col("a.component").alias("key"), F.col("b.component").alias("item")).distinct()
    joined = _merge(grouped.select(F.col("component").alias("id")).distinct(), across)
    final = grouped.join(joined.select(F.col("id").alias("component"), F.col("component").alias("root")), "component")
    smallest = final.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(final.join(smallest, "root").select("fp", "component_id", "root"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id", "text_sha256", F.col("root").alias("component"))


def later_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``text_sha256`` of all texts but the one of each component whose row has the smallest
    ``doc_id`` (missing ids last)."""
    found = near_duplicates(docs, shingle, distance).select(
        "component", F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256").alias("at"))
    first = found.groupBy("component").agg(F.min("at").alias("first"))
    return found.join(first, "component").where(F.col("at.text_sha256") != F.col("first.text_sha256")).select(
        "at.text_sha256").distinct()


def _merge(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``component``: the smallest id reachable over ``links``."""
    links = links.checkpoint()
    pairs = links.union(links.select(F.col("key").alias("item"), "key"))
    found = components(pairs).select(F.col("item").alias("id"), "component")
    return (nodes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))).checkpoint()


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with fingerprint and near-duplicate component: shingles of
    four words, up to four differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "fingerprint", "component_id")
