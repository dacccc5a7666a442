"""Customer master jobs: snapshot diffs, history, SCD2, change apply, mirrors.

Inputs are the daily full extracts of the customer master and the change
records that arrive in change files afterwards. Keys are (land, NUMMER);
where an extract holds a number twice, the row with the lowest rec_no counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.operators.changes import (
    keyless_diff,
    last_per_key,
    mirror,
    mirror_keep,
    reconcile,
    snapshot_diff,
    upsert_latest,
)
from kontor.operators.dedup import first_per_key
from kontor.sources.stored import lands_of, replace_partitions, write_version
from kontor.sources.tables import read_table

KEYS = ["land", "NUMMER"]
VALUES = ["NAME", "PLZ", "ORT", "EMAIL", "UMSATZ", "GESPERRT"]
CHANGE_VALUES = ["NAME", "PLZ", "ORT", "EMAIL", "UMSATZ"]
ROW = KEYS + VALUES
EXTRACT_COLUMNS = ["extract_day", "land", "rec_no", "NUMMER"] + VALUES

# Default parameters of the jobs over the stored extracts.
DIFF_OLD, DIFF_NEW = "2024-12-30", "2024-12-31"
BASE_DAY = "2024-12-31"
MIRROR_SCOPE = ["F01", "F03"]
RECONCILE_SOURCE, RECONCILE_REPLICA = "2024-12-29", "2024-12-28"
RELOAD_LANDS = ["F02", "F04"]


def extract_of(extracts: DataFrame, day: str) -> DataFrame:
    return extracts.where(F.col("extract_day") == F.lit(day).cast("date"))


def kept_rows(extracts: DataFrame, per_day: bool = True) -> DataFrame:
    """One row per (extract_day, land, NUMMER): the lowest rec_no."""
    keys = (["extract_day"] if per_day else []) + KEYS
    return first_per_key(extracts.select(*EXTRACT_COLUMNS), keys, ["rec_no"])


def customer_snapshot_diff(spark: SparkSession, data_dir: str, old: str = DIFF_OLD, new: str = DIFF_NEW) -> DataFrame:
    """Inserted, updated and deleted customers between two daily extracts."""
    ext = read_table(spark, data_dir, "customer_extracts")
    return snapshot_diff(kept_rows(extract_of(ext, old)), kept_rows(extract_of(ext, new)), KEYS, VALUES)


def customer_snapshot_diff_keyless(spark: SparkSession, data_dir: str, old: str = DIFF_OLD,
                                   new: str = DIFF_NEW) -> DataFrame:
    """Row-level multiset difference of two extracts, without a key."""
    ext = read_table(spark, data_dir, "customer_extracts")
    return keyless_diff(extract_of(ext, old), extract_of(ext, new), ROW)


def day_pairs(extracts: DataFrame) -> DataFrame:
    """(old_day, new_day) for consecutive extract days; one row per day."""
    days = extracts.select("extract_day").distinct()
    w = Window.orderBy("extract_day")
    return days.select(F.lag("extract_day").over(w).alias("old_day"), F.col("extract_day").alias("new_day")).where(
        F.col("old_day").isNotNull())


def changes_by_pair(kept: DataFrame, pairs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Differences of every (old_day, new_day) in ``pairs``, tagged with the newer day.

    All pairs are diffed in one pass: each kept row is tagged with the pair in
    which it is the old side and the pair in which it is the new side, and one
    full outer join on (pair, key) compares them. Pairs may hold per value of
    ``on`` only; one without an old day makes all its rows new.
    """
    def side(day: str) -> DataFrame:
        return kept.join(pairs.withColumn("extract_day", F.col(day)), ["extract_day", *on]).select("new_day", *ROW)

    diff = snapshot_diff(side("old_day"), side("new_day"), KEYS, VALUES, extra_keys=["new_day"])
    return diff.withColumnRenamed("new_day", "extract_day")


def change_history(extracts: DataFrame) -> DataFrame:
    """Changes between all consecutive extract days. The day-pair table has one
    row per extract day, so broadcasting it is bounded by the calendar."""
    return changes_by_pair(kept_rows(extracts), F.broadcast(day_pairs(extracts)))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured changes across all consecutive daily extracts."""
    return change_history(read_table(spark, data_dir, "customer_extracts"))


def append_change_history(extracts: DataFrame, history_path: str, since: str | None = None) -> None:
    """Store the changes of every extract day from ``since`` on (by default all).

    Each day has its own partition, which is replaced, never added to. So a
    rerun gives every day's changes exactly once, also where a corrected
    extract leaves a day without any. Earlier days are neither read nor touched.
    """
    pairs = day_pairs(extracts)
    if since is not None:
        pairs = pairs.where(F.col("new_day") >= F.lit(since).cast("date"))
    span = pairs.agg(F.min("old_day"), F.max("new_day")).first()
    if span[0] is None:
        return
    history = change_history(extracts.where(F.col("extract_day").between(*span)))
    replace_partitions(history, history_path, "extract_day", clear=lands_of(pairs, "new_day"))


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of inserted, updated and deleted customers per land."""
    hist = customer_change_history(spark, data_dir)
    return hist.groupBy("extract_day", "land", "op").agg(F.count(F.lit(1)).alias("changes"))


def scd2(extracts: DataFrame) -> DataFrame:
    """Versioned customers: maximal runs of consecutive extract days with equal values.

    The per-key window holds at most one row per extract day, so it is bounded
    by the number of extracts however hot a key is.
    """
    kept = kept_rows(extracts)
    days = extracts.select("extract_day").distinct()
    day_no = F.broadcast(days.select("extract_day", F.row_number().over(Window.orderBy("extract_day")).alias("_d")))
    last_day = days.agg(F.max("extract_day")).scalar()
    rows = kept.join(day_no, "extract_day")
    w = Window.partitionBy(*KEYS).orderBy("_d")
    prev_same = F.lit(True)
    for v in VALUES:
        prev_same = prev_same & F.lag(v).over(w).eqNullSafe(F.col(v))
    starts = (F.lag("_d").over(w).isNull() | (F.lag("_d").over(w) != F.col("_d") - 1) | ~prev_same)
    marked = rows.withColumn("_start", starts.cast("int"))
    versioned = marked.withColumn("_v", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = versioned.groupBy(*KEYS, "_v").agg(
        F.min(F.struct("extract_day", *VALUES)).alias("_first"), F.max("extract_day").alias("valid_to")
    )
    return out.select(
        *KEYS, *[F.col("_first").getField(v).alias(v) for v in VALUES],
        F.col("_first").getField("extract_day").alias("valid_from"), "valid_to",
        (F.col("valid_to") == last_day).alias("is_current"),
    )


def customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned customer dimension with validity ranges from the daily extracts."""
    return scd2(read_table(spark, data_dir, "customer_extracts"))


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: the earliest-arrived copy (ties: smallest file), op upper-cased."""
    cols = ["change_id", "file_name", "arrived_at", "land", "NUMMER", "seq", "changed_at", "op"] + CHANGE_VALUES
    first = first_per_key(changes.select(*cols), ["change_id"], ["arrived_at", "file_name"])
    return first.withColumn("op", F.upper("op"))


def dedup_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per change from redelivering change files."""
    return dedup_changes(read_table(spark, data_dir, "change_records"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per key: highest seq, then highest change_id."""
    clean = dedup_changes(changes).select(*KEYS, "seq", "change_id", "op", *CHANGE_VALUES)
    return last_per_key(clean, KEYS, ["seq", "change_id"])


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer master after upserting the winning change of every key."""
    target = kept_rows(base, per_day=False).select(*ROW)
    return upsert_latest(target, latest_changes(changes), KEYS, CHANGE_VALUES, keep=["GESPERRT"],
                         keep_default=False).select(*ROW)


def apply_customer_changes(spark: SparkSession, data_dir: str, base_day: str = BASE_DAY) -> DataFrame:
    """Current customer master: the last full extract with all change records applied."""
    ext = read_table(spark, data_dir, "customer_extracts")
    return apply_changes(extract_of(ext, base_day), read_table(spark, data_dir, "change_records"))


def publish_customer_table(base: DataFrame, changes: DataFrame, table_dir: str) -> int:
    """Write the applied customer master as the next version of the customer
    table; readers see it only once complete, never partly."""
    return write_version(apply_changes(base, changes), table_dir, by="land")


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same customer had arrived."""
    clean = dedup_changes(read_table(spark, data_dir, "change_records"))
    at = F.unix_micros("arrived_at")
    w = Window.partitionBy(*KEYS).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    seen = clean.withColumn("newer_seq", F.max("seq").over(w))
    return seen.where(F.col("newer_seq") > F.col("seq")).select(
        "change_id", "land", "NUMMER", "seq", "arrived_at", "newer_seq")


def mirror_customer_lands(spark: SparkSession, data_dir: str, scope: Sequence[str] = MIRROR_SCOPE) -> DataFrame:
    """Replica (2024-12-30) made equal to the source (2024-12-31) inside the chosen lands."""
    ext = read_table(spark, data_dir, "customer_extracts").select(*EXTRACT_COLUMNS)
    return mirror(extract_of(ext, DIFF_NEW), extract_of(ext, DIFF_OLD), "land", scope)


def mirror_customer_lands_keep(spark: SparkSession, data_dir: str,
                               scope: Sequence[str] = MIRROR_SCOPE) -> DataFrame:
    """Mirror inside the chosen lands without propagating deletions."""
    ext = read_table(spark, data_dir, "customer_extracts")
    src = kept_rows(extract_of(ext, DIFF_NEW))
    rep = kept_rows(extract_of(ext, DIFF_OLD))
    return mirror_keep(src, rep, KEYS, "land", scope).select(*EXTRACT_COLUMNS)


def mirror_lands_to(source: DataFrame, replica: DataFrame, replica_path: str, scope: Sequence[str]) -> list:
    """Make the stored replica equal the source inside ``scope``.

    The lands are compared first (exact per-land multiset reconciliation);
    only lands whose content differs are rewritten, and a land the source no
    longer has is emptied. Lands outside the scope are not touched. Returns
    the rewritten lands.
    """
    inside = F.col("land").isin(list(scope))
    status = reconcile(source.where(inside), replica.where(inside), "land", source.columns)
    differing = lands_of(status.where(F.col("status") != "equal"))
    if differing:
        replace_partitions(source.where(F.col("land").isin(differing)), replica_path, "land", clear=differing)
    return differing


def reconcile_customer_lands(spark: SparkSession, data_dir: str, source_day: str = RECONCILE_SOURCE,
                             replica_day: str = RECONCILE_REPLICA) -> DataFrame:
    """Per land: equal, different, missing or extra, with row counts."""
    ext = read_table(spark, data_dir, "customer_extracts")
    return reconcile(extract_of(ext, source_day), extract_of(ext, replica_day), "land", ROW)


def reload_lands(stored: DataFrame, fresh: DataFrame, lands: Sequence[str]) -> DataFrame:
    """Stored rows of other lands plus all fresh rows of the listed lands."""
    listed = F.col("land").isin(list(lands))
    return stored.where(~listed | F.col("land").isNull()).unionByName(fresh.where(listed))


def reload_lands_to(fresh: DataFrame, stored_path: str, lands: Sequence[str]) -> None:
    """Overwrite only the listed land partitions of the stored table with the
    fresh rows; a listed land without fresh rows is emptied."""
    replace_partitions(fresh.where(F.col("land").isin(list(lands))), stored_path, "land", clear=list(lands))


def reload_land_partitions(spark: SparkSession, data_dir: str, lands: Sequence[str] = RELOAD_LANDS) -> DataFrame:
    """The 2024-12-30 table with lands F02 and F04 reloaded from 2024-12-31."""
    ext = read_table(spark, data_dir, "customer_extracts").select(*EXTRACT_COLUMNS)
    return reload_lands(extract_of(ext, DIFF_OLD), extract_of(ext, DIFF_NEW), lands)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_COLS = "land, NUMMER, NAME, PLZ, ORT, EMAIL, UMSATZ, GESPERRT"
_KEPT = f"""kept AS (
  SELECT extract_day, {_COLS}, rec_no FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_day, land, NUMMER
                                 ORDER BY rec_no, NAME, PLZ, ORT, EMAIL, UMSATZ, GESPERRT) AS rn
    FROM customer_extracts) WHERE rn = 1)"""
_DIFFER = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in VALUES)
_PICK = ", ".join(f"CASE WHEN n.land IS NULL AND n.present IS NULL THEN o.{c} ELSE n.{c} END AS {c}"
                  for c in KEYS + VALUES)


def _diff_sql(old_pred: str, new_pred: str, pair: bool = False) -> str:
    join_pair = "o.new_day = n.new_day AND " if pair else ""
    day = "coalesce(n.new_day, o.new_day) AS extract_day, " if pair else ""
    return f"""
SELECT {day}CASE WHEN o.present IS NULL THEN 'I' WHEN n.present IS NULL THEN 'D' ELSE 'U' END AS op,
       {_PICK.replace("n.land IS NULL AND n.present IS NULL", "n.present IS NULL")}
FROM (SELECT *, true AS present FROM {old_pred}) o
FULL OUTER JOIN (SELECT *, true AS present FROM {new_pred}) n
  ON {join_pair}o.land IS NOT DISTINCT FROM n.land AND o.NUMMER IS NOT DISTINCT FROM n.NUMMER
WHERE o.present IS NULL OR n.present IS NULL OR {_DIFFER}"""


CUSTOMER_SNAPSHOT_DIFF_SQL = f"WITH {_KEPT}" + _diff_sql(
    f"kept WHERE extract_day = DATE '{DIFF_OLD}'", f"kept WHERE extract_day = DATE '{DIFF_NEW}'")

CUSTOMER_SNAPSHOT_DIFF_KEYLESS_SQL = f"""
SELECT 'I' AS op, * FROM (SELECT {_COLS} FROM customer_extracts WHERE extract_day = DATE '{DIFF_NEW}'
  EXCEPT ALL SELECT {_COLS} FROM customer_extracts WHERE extract_day = DATE '{DIFF_OLD}')
UNION ALL
SELECT 'D' AS op, * FROM (SELECT {_COLS} FROM customer_extracts WHERE extract_day = DATE '{DIFF_OLD}'
  EXCEPT ALL SELECT {_COLS} FROM customer_extracts WHERE extract_day = DATE '{DIFF_NEW}')"""

_PAIRS = """pairs AS (SELECT lag(d) OVER (ORDER BY d) AS old_day, d AS new_day
  FROM (SELECT DISTINCT extract_day AS d FROM customer_extracts))"""
CUSTOMER_CHANGE_HISTORY_SQL = f"WITH {_KEPT}, {_PAIRS}" + _diff_sql(
    "(SELECT p.new_day, k.* FROM kept k JOIN pairs p ON k.extract_day = p.old_day)",
    "(SELECT p.new_day, k.* FROM kept k JOIN pairs p ON k.extract_day = p.new_day WHERE p.old_day IS NOT NULL)",
    pair=True)

CUSTOMER_CHANGE_COUNTS_SQL = (f"WITH {_KEPT}, {_PAIRS}, hist AS (" + _diff_sql(
    "(SELECT p.new_day, k.* FROM kept k JOIN pairs p ON k.extract_day = p.old_day)",
    "(SELECT p.new_day, k.* FROM kept k JOIN pairs p ON k.extract_day = p.new_day WHERE p.old_day IS NOT NULL)",
    pair=True) + ") SELECT extract_day, land, op, count(*) AS changes FROM hist GROUP BY 1, 2, 3")

_SAME_AS_PREV = " AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in VALUES)
CUSTOMER_SCD2_SQL = f"""
WITH {_KEPT},
days AS (SELECT d, row_number() OVER (ORDER BY d) AS dn FROM (SELECT DISTINCT extract_day AS d FROM customer_extracts)),
r AS (SELECT k.*, days.dn FROM kept k JOIN days ON k.extract_day = days.d),
s AS (SELECT *, CASE WHEN lag(dn) OVER w IS NULL OR lag(dn) OVER w <> dn - 1 OR NOT ({_SAME_AS_PREV})
                     THEN 1 ELSE 0 END AS st FROM r WINDOW w AS (PARTITION BY land, NUMMER ORDER BY dn)),
v AS (SELECT *, sum(st) OVER (PARTITION BY land, NUMMER ORDER BY dn ROWS UNBOUNDED PRECEDING) AS ver FROM s)
SELECT land, NUMMER, arg_min(NAME, dn) AS NAME, arg_min(PLZ, dn) AS PLZ, arg_min(ORT, dn) AS ORT,
       arg_min(EMAIL, dn) AS EMAIL, arg_min(UMSATZ, dn) AS UMSATZ, arg_min(GESPERRT, dn) AS GESPERRT,
       min(extract_day) AS valid_from, max(extract_day) AS valid_to,
       max(extract_day) = (SELECT max(extract_day) FROM customer_extracts) AS is_current
FROM v GROUP BY land, NUMMER, ver"""

_DEDUP = """dd AS (
  SELECT change_id, file_name, arrived_at, land, NUMMER, seq, changed_at, upper(op) AS op,
         NAME, PLZ, ORT, EMAIL, UMSATZ FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, file_name, land, NUMMER, seq,
                                 changed_at, op, NAME, PLZ, ORT, EMAIL, UMSATZ) AS rn
    FROM change_records) WHERE rn = 1)"""
DEDUP_CHANGE_RECORDS_SQL = f"WITH {_DEDUP} SELECT * FROM dd"

APPLY_CUSTOMER_CHANGES_SQL = f"""
WITH {_KEPT}, {_DEDUP},
t AS (SELECT {_COLS} FROM kept WHERE extract_day = DATE '{BASE_DAY}'),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY land, NUMMER ORDER BY seq DESC, change_id DESC) AS rn
                     FROM dd) WHERE rn = 1)
SELECT CASE WHEN c.op IS NOT NULL THEN c.land ELSE t.land END AS land,
       CASE WHEN c.op IS NOT NULL THEN c.NUMMER ELSE t.NUMMER END AS NUMMER,
       CASE WHEN c.op IS NOT NULL THEN c.NAME ELSE t.NAME END AS NAME,
       CASE WHEN c.op IS NOT NULL THEN c.PLZ ELSE t.PLZ END AS PLZ,
       CASE WHEN c.op IS NOT NULL THEN c.ORT ELSE t.ORT END AS ORT,
       CASE WHEN c.op IS NOT NULL THEN c.EMAIL ELSE t.EMAIL END AS EMAIL,
       CASE WHEN c.op IS NOT NULL THEN c.UMSATZ ELSE t.UMSATZ END AS UMSATZ,
       CASE WHEN t.present IS NULL THEN false ELSE t.GESPERRT END AS GESPERRT
FROM (SELECT *, true AS present FROM t) t
FULL OUTER JOIN c ON t.land IS NOT DISTINCT FROM c.land AND t.NUMMER IS NOT DISTINCT FROM c.NUMMER
WHERE c.op IS NULL OR c.op <> 'D'"""

LATE_CHANGES_SQL = f"""
WITH {_DEDUP}
SELECT change_id, land, NUMMER, seq, arrived_at, newer_seq FROM (
  SELECT a.change_id, a.land, a.NUMMER, a.seq, a.arrived_at,
         (SELECT max(b.seq) FROM dd b WHERE b.land IS NOT DISTINCT FROM a.land
            AND b.NUMMER IS NOT DISTINCT FROM a.NUMMER AND b.arrived_at < a.arrived_at) AS newer_seq
  FROM dd a) WHERE newer_seq > seq"""

_ALL = "extract_day, land, rec_no, NUMMER, NAME, PLZ, ORT, EMAIL, UMSATZ, GESPERRT"
_SCOPE = ", ".join(f"'{x}'" for x in MIRROR_SCOPE)
MIRROR_CUSTOMER_LANDS_SQL = f"""
SELECT {_ALL} FROM customer_extracts WHERE extract_day = DATE '{DIFF_OLD}' AND land NOT IN ({_SCOPE})
UNION ALL
SELECT {_ALL} FROM customer_extracts WHERE extract_day = DATE '{DIFF_NEW}' AND land IN ({_SCOPE})"""

MIRROR_CUSTOMER_LANDS_KEEP_SQL = f"""
WITH k AS (SELECT {_ALL} FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_day, land, NUMMER
                                 ORDER BY rec_no, NAME, PLZ, ORT, EMAIL, UMSATZ, GESPERRT) AS rn
    FROM customer_extracts) WHERE rn = 1),
s AS (SELECT * FROM k WHERE extract_day = DATE '{DIFF_NEW}' AND land IN ({_SCOPE})),
r AS (SELECT * FROM k WHERE extract_day = DATE '{DIFF_OLD}')
SELECT * FROM r WHERE land NOT IN ({_SCOPE})
UNION ALL SELECT * FROM s
UNION ALL SELECT * FROM r WHERE land IN ({_SCOPE}) AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.land = r.land AND s.NUMMER IS NOT DISTINCT FROM r.NUMMER)"""

RECONCILE_CUSTOMER_LANDS_SQL = f"""
WITH s AS (SELECT {_COLS}, count(*) AS n FROM customer_extracts WHERE extract_day = DATE '{RECONCILE_SOURCE}'
           GROUP BY ALL),
r AS (SELECT {_COLS}, count(*) AS n FROM customer_extracts WHERE extract_day = DATE '{RECONCILE_REPLICA}'
      GROUP BY ALL),
j AS (SELECT coalesce(s.land, r.land) AS land, coalesce(s.n, 0) AS sn, coalesce(r.n, 0) AS rn
      FROM s FULL OUTER JOIN r ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in ROW)}),
p AS (SELECT land, sum(sn) AS source_rows, sum(rn) AS replica_rows, max(CASE WHEN sn <> rn THEN 1 ELSE 0 END) AS d
      FROM j GROUP BY 1)
SELECT land, CASE WHEN replica_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                  WHEN d = 1 THEN 'different' ELSE 'equal' END AS status,
       CAST(source_rows AS BIGINT) AS source_rows, CAST(replica_rows AS BIGINT) AS replica_rows FROM p"""

_RELOAD = ", ".join(f"'{x}'" for x in RELOAD_LANDS)
RELOAD_LAND_PARTITIONS_SQL = f"""
SELECT {_ALL} FROM customer_extracts WHERE extract_day = DATE '{DIFF_OLD}' AND land NOT IN ({_RELOAD})
UNION ALL
SELECT {_ALL} FROM customer_extracts WHERE extract_day = DATE '{DIFF_NEW}' AND land IN ({_RELOAD})"""
