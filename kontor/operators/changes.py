"""Change capture and apply operators on DataFrames.

All comparisons treat null as equal to null and compare text exactly. Keys
may contain nulls; a null key value is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values_differ(cols: Sequence[str], lp: str, rp: str) -> F.Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(lp + c).eqNullSafe(F.col(rp + c))
    return ~same


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str],
                  extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose state differs between two keyed snapshots (one row per key).

    op is 'I' (only in new), 'D' (only in old) or 'U' (values differ); values
    are new's, or old's for 'D'. ``extra_keys`` are matched like keys and
    carried along (used to diff many snapshot pairs in one pass).
    """
    keys, values, extra_keys = list(keys), list(values), list(extra_keys)
    match = extra_keys + keys
    o = old.select(*[F.col(c).alias("o_" + c) for c in match + values], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias("n_" + c) for c in match + values], F.lit(True).alias("_in_new"))
    cond = None
    for c in match:
        e = o["o_" + c].eqNullSafe(n["n_" + c])
        cond = e if cond is None else cond & e
    j = o.join(n, cond, "full_outer")
    op = (F.when(j["_in_old"].isNull(), "I").when(j["_in_new"].isNull(), "D")
          .when(_values_differ(values, "o_", "n_"), "U"))
    deleted = j["_in_new"].isNull()
    out = j.select(
        *[F.when(deleted, F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c) for c in extra_keys],
        op.alias("op"),
        *[F.when(deleted, F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c) for c in keys + values],
    )
    return out.where(F.col("op").isNotNull())


def keyless_diff(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Multiset difference: new's excess rows as 'I', old's excess rows as 'D'."""
    cols = list(cols)
    o, n = old.select(*cols), new.select(*cols)
    ins = n.exceptAll(o).select(F.lit("I").alias("op"), *cols)
    dels = o.exceptAll(n).select(F.lit("D").alias("op"), *cols)
    return ins.unionByName(dels)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by`` (map-side combined)."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    last = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(*keys, *[F.col("_last").getField(c).alias(c) for c in order_by + rest]).select(*df.columns)


def upsert_latest(target: DataFrame, latest: DataFrame, keys: Sequence[str], values: Sequence[str],
                  keep: Sequence[str] = (), keep_default=None) -> DataFrame:
    """Apply one winning change per key to ``target``.

    ``latest`` has ``keys``, ``op`` ('I', 'U' or 'D') and ``values``. A 'D'
    removes the key; 'I' and 'U' set the values (inserting if absent); columns
    in ``keep`` stay as in the target, or ``keep_default`` for new keys.
    """
    keys, values, keep = list(keys), list(values), list(keep)
    t = target.select(*[F.col(c).alias("t_" + c) for c in keys + values + keep], F.lit(True).alias("_in_t"))
    c = latest.select(*[F.col(k).alias("c_" + k) for k in keys + values], F.col("op").alias("_op"))
    cond = None
    for k in keys:
        e = t["t_" + k].eqNullSafe(c["c_" + k])
        cond = e if cond is None else cond & e
    j = t.join(c, cond, "full_outer").where(F.col("_op").isNull() | (F.col("_op") != "D"))
    changed = F.col("_op").isNotNull()
    return j.select(
        *[F.when(changed, F.col("c_" + k)).otherwise(F.col("t_" + k)).alias(k) for k in keys],
        *[F.when(changed, F.col("c_" + v)).otherwise(F.col("t_" + v)).alias(v) for v in values],
        *[F.when(F.col("_in_t").isNull(), F.lit(keep_default)).otherwise(F.col("t_" + k)).alias(k) for k in keep],
    )


def mirror(source: DataFrame, replica: DataFrame, scope_col: str, scope: Sequence[str]) -> DataFrame:
    """Replica outside ``scope`` unchanged, plus exactly the source's rows inside it."""
    inside = F.col(scope_col).isin(list(scope))
    return replica.where(~inside | F.col(scope_col).isNull()).unionByName(source.where(inside))


def mirror_keep(source: DataFrame, replica: DataFrame, keys: Sequence[str], scope_col: str,
                scope: Sequence[str]) -> DataFrame:
    """Like ``mirror`` but keys missing from the source keep the replica's row.

    Both sides must already be unique per key.
    """
    keys = list(keys)
    inside = F.col(scope_col).isin(list(scope))
    outside = replica.where(~inside | F.col(scope_col).isNull())
    src = source.where(inside)
    src_keys = src.select(*[F.col(k).alias("_k_" + k) for k in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col("_k_" + k))
        cond = e if cond is None else cond & e
    rep_only = replica.where(inside).join(src_keys, cond, "left_anti")
    return outside.unionByName(src).unionByName(rep_only)


def reconcile(source: DataFrame, replica: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Exact per-partition multiset comparison: equal, different, missing or extra.

    Each side is counted per distinct row (combined map-side), the counts are
    matched with a null-safe full outer join, and the result is rolled up per
    partition value. No row order or sampling is involved.
    """
    cols = list(cols)
    s = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("_sn"))
    r = replica.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rn"))
    s2 = s.select(*[F.col(c).alias("s_" + c) for c in cols], "_sn")
    r2 = r.select(*[F.col(c).alias("r_" + c) for c in cols], "_rn")
    cond = None
    for c in cols:
        e = s2["s_" + c].eqNullSafe(r2["r_" + c])
        cond = e if cond is None else cond & e
    j = s2.join(r2, cond, "full_outer").select(
        F.coalesce(F.col("s_" + by), F.col("r_" + by)).alias(by),
        F.coalesce(F.col("_sn"), F.lit(0)).alias("_sn"),
        F.coalesce(F.col("_rn"), F.lit(0)).alias("_rn"),
    )
    per = j.groupBy(by).agg(
        F.sum("_sn").alias("source_rows"),
        F.sum("_rn").alias("replica_rows"),
        F.max(F.when(F.col("_sn") != F.col("_rn"), 1).otherwise(0)).alias("_diff"),
    )
    status = (F.when(F.col("replica_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
              .when(F.col("_diff") == 1, "different").otherwise("equal"))
    return per.select(by, status.alias("status"), F.col("source_rows").cast("bigint"),
                      F.col("replica_rows").cast("bigint"))
