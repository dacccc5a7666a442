"""Connected components of a bipartite item-key graph.

Items are linked when they share a key. Labels start as the item ids and are
propagated by two aggregations per round: every key takes the smallest label
of its items, every item the smallest label of its keys. Each round then
jumps every item to its label's label (a label is itself an item of the same
component with a smaller id), which halves chain lengths, so long chains
converge in a logarithmic number of rounds. Rounds continue until no label
moves; there is no round cap. A key shared by a third of all items is just a
large group in a map-side-combined ``min``; no pairs of items are ever
formed. Every round is stored with ``checkpoint()`` in the session's shared
checkpoint folder, so plans stay small and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import checkpoint_root


def components(edges: DataFrame, item_col: str = "item", key_col: str = "key") -> DataFrame:
    """(item, component) where component is the smallest item id of its component.

    ``edges`` holds (item, key) pairs; items without edges are not returned.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(item_col).alias("item"), F.col(key_col).alias("key")).distinct()
    e = e.checkpoint()
    labels = e.select("item").distinct().withColumn("label", F.col("item"))
    while True:
        key_label = e.join(labels, "item").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = e.join(key_label, "key").groupBy("item").agg(F.min("klabel").alias("new"))
        stepped = labels.join(proposed, "item").select(
            "item", "label", F.least("label", "new").alias("_step"))
        jumps = stepped.select(F.col("item").alias("_step"), F.col("_step").alias("_via"))
        updated = stepped.join(jumps, "_step", "left").select(
            "item", F.least("_step", F.coalesce("_via", "_step")).alias("_new"), "label")
        updated = updated.select("item", F.col("_new").alias("label"), (F.col("_new") < F.col("label")).alias("_moved"))
        updated = updated.checkpoint()
        moved = updated.where("_moved").limit(1).count()
        labels = updated.select("item", "label")
        if moved == 0:
            break
    return labels.withColumnRenamed("item", item_col).withColumnRenamed("label", "component")
