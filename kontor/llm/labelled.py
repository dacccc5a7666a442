"""Names of texts, and a bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(text: Column) -> Column:
    """Names a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``docs`` joined with at most ``most_rows`` rows of ``labels``.

    The sample is the labels with the smallest hashes of ``doc_id``, so it does
    not change between runs. It is the only side that is broadcast, and its
    size is bounded by ``most_rows``.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
