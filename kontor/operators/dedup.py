"""Keep-first deduplication that survives hot keys.

``first_per_key`` keeps the whole first row of each key under an ordering. It
is written as ``min(struct(order..., rest...))`` per key rather than a
``row_number`` window: the aggregate is combined map-side, so a key that holds
a third of all rows is reduced inside each task before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order_by`` (ascending,
    nulls first). Remaining ties are broken by the other columns, so the result
    does not depend on partitioning."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(c) for c in order_by + rest])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col(k) for k in keys], *[F.col("_first").getField(c).alias(c) for c in order_by + rest]).select(
        *df.columns
    )
