"""Broadcast a join side only behind a checked size bound.

Spark's static size estimate multiplies the sizes of a join's inputs, so a
dimension built with joins (an article master enriched from a workbook, a
feed matched to its header) is estimated far above the broadcast threshold
even when it is tiny, and the fact side gets shuffled for nothing. Here the
caller supplies a proven bound on the side's bytes (for example the summed
text lengths of the tables it was built from, plus a per-row overhead); the
side is broadcast when that bound is under the session's broadcast
threshold. Beyond it, the plan is left to Spark (a shuffle join, or a
broadcast if adaptive execution finds the side small at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed bytes of one row in a broadcast hash relation on top of its text:
# null bits, fixed-width slots, offsets and the hash map entry.
ROW_OVERHEAD_BYTES = 64


def broadcast_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def broadcast_within(side: DataFrame, byte_bound: int) -> DataFrame:
    """``side`` marked for broadcast when ``byte_bound`` fits the broadcast
    threshold; otherwise unchanged."""
    limit = broadcast_threshold(side)
    if limit > 0 and byte_bound <= limit:
        return F.broadcast(side)
    return side
