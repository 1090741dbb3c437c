"""Keyed tables that grow by merging: a merge rewrites only the key partitions it touches.

A table is plain Parquet under one folder. ``rows/version=N/part=K`` holds the rows whose key hashes
to part K, as merge N left them. A merge reads the parts of the keys it brings, writes them anew
under its own number, and then a commit marker that lists them. Readers take each part from its
newest committed version, so a merge that fails leaves the table as it was, and its retry
replaces what it had written. ``files`` lists the feed files merged so far: one that comes again
is left out before any of its lines is read.

One writer merges at a time. Earlier versions stay readable (``before``) until the folder's owner
deletes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.streaming import versions as V

DEFAULT_PARTS = 64  # for tables of a few GB; choose more where a part would exceed a task's share


@dataclass(frozen=True)
class KeyedTable:
    """``parts`` counts only when the table's first merge creates it; later ones keep its number."""

    spark: SparkSession
    root: str
    key: str
    schema: str
    parts: int = DEFAULT_PARTS

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all or some parts, as of the newest merge or the newest one ``before`` a version."""
        log = V.committed(self.spark, self.root, before)
        found = []
        if log is not None:
            newest = log.where("part IS NOT NULL").groupBy("part").agg(F.max("v").alias("v"))
            found = [r for r in newest.collect() if parts is None or r["part"] in set(parts)]  # one row per part
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/rows/version={r['v']}/part={r['part']}" for r in found])

    def unmerged(self, files: DataFrame, before: int | None = None) -> DataFrame:
        """``files`` (``file_path``, ...) without those that an earlier merge holds."""
        log = V.committed(self.spark, self.root, before)
        if log is None:
            return files
        held = self.spark.read.schema("file_path string, version bigint").parquet(f"{self.root}/files")
        return files.join(held.join(log.select(F.col("v").alias("version")).distinct(), "version"), "file_path", "left_anti")

    def is_merged(self, version: int) -> bool:
        log = V.committed(self.spark, self.root)
        return log is not None and not log.where(F.col("v") == version).isEmpty()

    def part(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def merge(self, keys: DataFrame, files: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Replace the parts that hold ``keys`` by ``combine(their present rows)``; returns the version written.

        ``combine`` gets whole parts and must return all of their rows, changed or not. ``version`` is the number of a
        stream's batch, by default the next free one. A batch that runs again replaces what its failed run
        wrote, and does nothing if that run was committed.
        """
        if version is not None and self.is_merged(version):
            return version
        last = V.last_committed(self.spark, self.root, before=version)
        if version is None:
            version = 0 if last is None else last + 1
        count = self.parts if last is None else V.committed(self.spark, self.root, version).agg(F.max("parts")).first()[0]
        touched = [r[0] for r in keys.select(self.part(count).alias("part")).distinct().collect()]  # at most ``count``
        if touched:
            rows = combine(self.read(touched, before=version)).withColumn("part", self.part(count))
            # Rebalancing keeps one file per part where parts are small and splits a part that one key fills.
            (rows.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part")
             .parquet(f"{self.root}/rows/version={version}"))
        files.select("file_path").write.mode("overwrite").parquet(f"{self.root}/files/version={version}")
        V.commit(self.spark, self.root, version, touched or [None], count)
        return version
