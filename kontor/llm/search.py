"""Ranked lexical search of every document for a stated set of queries.

The documents are indexed in segments that hold, for every term of the queries, the
list of documents with it. A query goes through a segment in two ways. Its short
lists are summed term by term into accumulators. These then count as one more list
with a known highest score, beside the long lists, and documents are scored one
after another over all of them: lists whose highest scores together cannot reach the
query's tenth best document so far propose no documents, and are only looked into for
documents that others propose and that can still get there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root, ship_package

# Lists of up to this share of a segment's documents are short.
SHORT_SHARE = 1 / 16
# Bytes of query texts answered in one pass over the documents; more take more passes.
PASS_BYTES = 8 << 20
# Scores hold a thousandth of a nat of term weight, times this for a term's frequency.
FULL = 1_000_000_000
INDEX = ("doc_ids array<long>, lengths array<int>, terms array<int>, sizes array<int>, places array<int>, counts array<int>")

# Term characters are ASCII letters and digits and everything beyond ASCII, so terms can be
# cut from UTF-8 bytes. Only ASCII letters lose their case.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row a segment: its documents, and the postings of the terms in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            lengths, keys = np.zeros(b.num_rows, np.int32), []
            for at, text in enumerate(b["text"]):
                words = terms_of(text.as_py())
                lengths[at] = len(words)
                known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                keys.append(known[known >= 0] * b.num_rows + at)
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            terms, sizes = np.unique(found // b.num_rows, return_counts=True)
            columns = [b["doc_id"].cast(pa.int64()), *(pa.array(x.astype(np.int32)) for x in (
                lengths, terms, sizes, found % b.num_rows, counts))]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                             ["doc_ids", "lengths", "terms", "sizes", "places", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


class Segment:
    """The posting lists of some documents, with what each document scores in them."""

    def __init__(self, row: dict[str, pa.Scalar], weights: np.ndarray, documents: int, length: int):
        self.doc_ids = row["doc_ids"].values
        lengths, terms, sizes, places, counts = (
            row[c].values.to_numpy().astype(np.int64) for c in ("lengths", "terms", "sizes", "places", "counts"))
        # Few lengths differ; Python's integers hold the products of any corpus.
        kinds, kind = np.unique(lengths, return_inverse=True)
        damping = np.array([25 + 75 * n * documents // length for n in kinds.tolist()], np.int64)[kind]
        points = np.repeat(weights[terms], sizes) * (FULL * counts // (1000 * counts + 8 * damping[places]))
        ends = np.cumsum(sizes)
        self.lists = {t: (places[e - n : e], points[e - n : e], int(points[e - n : e].max()))
                      for t, n, e in zip(terms.tolist(), sizes.tolist(), ends.tolist())}

    def best(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of all documents that score ``least`` or more (above 0)."""
        size = len(self.doc_ids)
        short, long = np.zeros(size, np.int64), []
        for term, times in query.items():
            if term in self.lists:
                places, points, most = self.lists[term]
                if len(places) <= size * SHORT_SHARE:
                    short[places] += times * points
                else:
                    long.append((times * most, places, times * points))
        summed = np.flatnonzero(short)
        lists = sorted([*long, (int(short.max()), summed, short[summed])], key=lambda x: x[0])
        reach = np.cumsum([x[0] for x in lists])
        proposing = int(np.searchsorted(reach, max(least, 1)))
        scores = np.zeros(size, np.int64)
        for _, places, points in lists[proposing:]:
            scores[places] += points
        open_ = np.flatnonzero(scores)
        scores = scores[open_]
        for k in range(proposing - 1, -1, -1):
            able = scores + reach[k] >= least
            open_, scores = open_[able], scores[able]
            _, places, points = lists[k]
            if len(places) and len(open_):
                at = np.minimum(np.searchsorted(places, open_), len(places) - 1)
                scores = scores + np.where(places[at] == open_, points[at], 0)
        good = scores >= max(least, 1)
        return open_[good], scores[good]


def _answers(docs: DataFrame, queries: list[Counter], most: int) -> DataFrame:
    """(query, doc_id, score): what may be among the best documents of each query, by its place in the list."""
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    wanted = [{numbers[t]: times for t, times in q.items()} for q in queries]
    index = _index(docs, numbers).checkpoint()
    documents, length = index.agg(
        F.coalesce(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    # One row for each term of the queries at most.
    holding = (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
               .agg(F.sum("t.sizes").alias("n")).collect())
    weights = np.zeros(len(numbers), np.int64)
    for term, n in holding:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple[int, bool, int]]] = [[] for _ in wanted]
        for b in batches:
            for i in range(b.num_rows):
                segment = Segment({c: b[c][i] for c in b.schema.names}, weights, documents, length)
                for q, query in enumerate(wanted):
                    places, scores = segment.best(query, -kept[q][-1][0] if len(kept[q]) == most else 0)
                    if len(scores) > most:
                        able = scores >= np.partition(scores, -most)[-most]
                        places, scores = places[able], scores[able]
                    ids = segment.doc_ids.take(pa.array(places)).to_pylist()
                    kept[q] = sorted([*kept[q], *((-s, d is None, d or 0) for s, d in zip(scores.tolist(), ids))])[:most]
        rows = [(q, None if no_id else d, -s) for q, found in enumerate(kept) for s, no_id, d in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))],
                                             ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for every item.

    An item's text is its query; a term counts as often as the text repeats it. A
    document's score adds up, over these terms, a weight that falls with the number of
    documents holding the term, times a share that rises with the term's frequency in
    the document and falls with the document's length. Equal scores go by ``doc_id``,
    missing ids last. Only documents that share a term of some weight with the item are
    ranked, so an item may have fewer rows, or none, as with a null or empty text. Rows that
    repeat an item's id and text count once; other texts under the same id have ranks of their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for k in range(passes):
        asked = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if not asked:
            continue
        names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(asked)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = (_answers(docs, [Counter(terms_of(r["text"])) for r in asked], most)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
        found = found.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text"))
