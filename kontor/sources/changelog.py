"""A keyed table that takes changes by adding small files, and merges them on reading.

Rows are spread over a fixed number of ranges of their key's hash, and each range has
its rows sorted in files of its own. A batch of changes is stored as it is, a row for
each key it touches. A reader merges the ranges with the batches stored since.
Compaction, which may run beside writers and readers, merges waiting batches into the
ranges that hold one of their keys and leaves the files of all others alone.

    base/v=N/range=R   rows of range R with all batches below N
    changes/v=B        batch B
    index/v=N          for every range the version of its newest rows

A version counts once its write is complete (``_SUCCESS``). The index is written last, so a
stopped compaction changes nothing. Files are never changed; old versions stay until the
storage's own retention removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.stored import complete_versions


class ChangeLogTable:
    """One such table under ``path``.

    ``fold`` reduces rows of ``schema`` to one row a key, of the same schema; it must not matter in which
    order or how often rows are folded. ``ranges`` is fixed when the table is created;
    choose it so that a range fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], fold: Callable[[DataFrame], DataFrame],
                 ranges: int = 64):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.fold, self.ranges = list(keys), fold, ranges

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _index(self) -> tuple[int, dict[int, int], int]:
        """How many batches the base holds, the version of each range, and the number of ranges."""
        newest = complete_versions(self.spark, f"{self.path}/index")[-1]
        rows = self.spark.read.schema("range int, version int").parquet(f"{self.path}/index/v={newest}").collect()
        held = {r["range"]: r["version"] for r in rows}
        return newest, held, len(held)

    def _store(self, rows: DataFrame, version: int, ranges: int) -> None:
        """Rows sorted by key, each range in a file of its own."""
        placed = rows.withColumn("range", F.pmod(F.xxhash64(*self.keys), F.lit(ranges)).cast("int"))
        (placed.repartition("range").sortWithinPartitions("range", *self.keys)
         .write.mode("overwrite").partitionBy("range").parquet(f"{self.path}/base/v={version}"))

    def _commit(self, held: dict[int, int], version: int) -> None:
        self.spark.createDataFrame(sorted(held.items()), "range int, version int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/index/v={version}")

    def create(self, rows: DataFrame) -> bool:
        """Store the first rows, unless the table exists; tells whether it did."""
        if complete_versions(self.spark, f"{self.path}/index"):
            return False
        self._store(self.fold(rows), 0, self.ranges)
        self._commit(dict.fromkeys(range(self.ranges), 0), 0)
        return True

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store batch ``batch`` (from 0 on). A repeated batch replaces itself."""
        self.fold(rows).sortWithinPartitions(*self.keys).write.mode("overwrite").parquet(f"{self.path}/changes/v={batch}")

    def waiting(self) -> list[int]:
        """Batches that no compaction has taken in."""
        newest = self._index()[0]
        return [b for b in complete_versions(self.spark, f"{self.path}/changes") if b >= newest]

    def _base(self, held: dict[int, int], of: Sequence[int]) -> DataFrame:
        # A range without rows has no folder.
        wanted = {r: held[r] for r in of}
        stored = []
        for version in set(wanted.values()):
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/base/v={version}")
            system = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            names = {status.getPath().getName() for status in system.listStatus(folder)}
            stored += [f"{self.path}/base/v={version}/range={r}" for r, v in wanted.items() if v == version and f"range={r}" in names]
        return self._read(stored)

    def rows(self) -> DataFrame:
        """The table as of now, one row a key."""
        _, held, _ = self._index()
        changes = self._read([f"{self.path}/changes/v={b}" for b in self.waiting()])
        return self.fold(self._base(held, list(held)).unionByName(changes))

    def compact(self) -> list[int]:
        """Merge the waiting batches into their ranges; returns the ranges written."""
        newest, held, ranges = self._index()
        batches = self.waiting()
        if not batches:
            return []
        changes = self._read([f"{self.path}/changes/v={b}" for b in batches])
        touched = sorted(r[0] for r in changes.select(F.pmod(F.xxhash64(*self.keys), F.lit(ranges)).cast("int")).distinct().collect())
        version = batches[-1] + 1
        self._store(self.fold(self._base(held, touched).unionByName(changes)), version, ranges)
        self._commit(held | dict.fromkeys(touched, version), version)
        return touched
