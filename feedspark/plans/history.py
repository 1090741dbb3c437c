"""Catalog history across landed feed files: file-to-file diffs, a versioned (SCD2)
history of each key's records, an upserted catalog, and generic equivalence groups.

Landing files are ordered by modification time, equal times by descending path,
so the last one is the file the snapshot jobs pick. A key's content in a file is
the multiset of its record lines. The history and the catalog are stored tables into
which files are merged as they land, in any order (see ``feedspark.stored``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.layout import M25
from feedspark.operators import assemble as A
from feedspark.operators import records as R
from feedspark.operators.components import min_label_components
from feedspark.plans.snapshots import LANDING_PREFIX, landing_listing
from feedspark.session import fresh_path, materialize
from feedspark.sources.tables import feed_files, feed_lines
from feedspark.stored import DEFAULT_PARTS, KeyedTable

WIDE = M25.wide_names()


def landing_order(time: str = "modified_at") -> list[Column]:
    """The order in which files landed: by time, equal times by descending path."""
    return [F.col(time).asc(), F.col("file_path").desc()]


def landed_files(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Non-empty objects under the landing prefix: the files that the jobs below merge."""
    return landing_listing(listing, prefix).where(F.col("size_bytes") > 0)


def new_files(table: KeyedTable, lines: DataFrame, landed: DataFrame, version: int | None = None) -> DataFrame:
    """``file_path, modified_at`` of the landed files that have lines here and aren't part of ``table`` yet."""
    files = table.unmerged(landed.select("file_path", "modified_at"), before=version)
    return materialize(files.join(lines.select("file_path").distinct(), "file_path", "left_semi"))


def file_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed between the two newest landed files."""
    newest = landed_files(feed_files(spark, root)).orderBy(F.col("modified_at").desc(), F.col("file_path").asc())
    paths = [r["file_path"] for r in newest.limit(2).collect()]
    if len(paths) < 2:
        return spark.createDataFrame([], "NDC string, status string")
    two = R.record_lines(feed_lines(spark, root).where(F.col("file_path").isin(paths)))
    two = two.withColumn("new", F.col("file_path") == F.lit(paths[0]))
    lines = two.groupBy("NDC", "value").agg(F.count_if("new").alias("nn"), F.count_if(~F.col("new")).alias("on"))
    per_key = lines.groupBy("NDC").agg(F.sum("nn").alias("nn"), F.sum("on").alias("on"),
                                       F.max((F.col("nn") != F.col("on")).cast("int")).alias("d"))
    status = (F.when(F.col("on") == 0, "added").when(F.col("nn") == 0, "removed").otherwise("changed"))
    return per_key.where(F.col("d") == 1).select("NDC", status.alias("status"))


# ---------------------------------------------------------------- versioned history

HISTORY_COLUMNS = ["NDC", "file_path", "valid_from", "valid_to", "is_current", "records"]


def history_table(spark: SparkSession, root: str, parts: int = DEFAULT_PARTS) -> KeyedTable:
    """The stored history: one row per key and file that holds it, ``opens`` where a version starts.

    Files that bring nothing new are kept as well, because a file that lands late may put
    another content before them and so turn them into versions.
    """
    return KeyedTable(spark, root, "NDC", "NDC string, file_path string, valid_from timestamp, valid_to timestamp, "
                      "is_current boolean, records bigint, content array<bigint>, opens boolean", parts)


def file_contents(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per key and file: its number of records, and a digest of them that ignores their order.

    The digest adds up two 64-bit hashes of each record in halves, so it is built before the shuffle,
    whatever a key's number of records, and repeated records count. Different contents share
    one with a chance of about 1 in 2^128.
    """
    recs = R.record_lines(lines).join(files, "file_path")
    hashes = [F.xxhash64("value"), F.xxhash64(F.lit(1), "value")]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned(h, 32))]
    sums = recs.groupBy("NDC", "file_path", F.col("modified_at").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(h).alias(f"_{k}") for k, h in enumerate(halves)])
    return sums.select("NDC", "file_path", "valid_from", "records", F.array(*[f"_{k}" for k in range(len(halves))]).alias("content"))


def merge_history(table: KeyedTable, lines: DataFrame, landed: DataFrame, version: int | None = None) -> None:
    """Merge landed files into the history, in any order: a late file's versions go between the ones around it."""
    files = new_files(table, lines, landed, version)
    new = materialize(file_contents(lines, files))

    def versions(held: DataFrame) -> DataFrame:
        # A key has one row per file here, so no window partition grows with its records.
        before = F.lag("content").over(Window.partitionBy("NDC").orderBy(*landing_order("valid_from")))
        rows = (held.select(*new.columns).unionByName(new)
                .withColumn("opens", before.isNull() | (before != F.col("content"))))
        later = Window.partitionBy("NDC").orderBy(F.col("valid_from").desc(), F.col("file_path").asc()).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("valid_to", F.last(F.when(F.col("opens"), F.col("valid_from")), ignorenulls=True).over(later))
        return rows.withColumn("is_current", F.col("valid_to").isNull()).select(*held.columns)

    table.merge(new, files, versions, version)


def history_rows(table: KeyedTable) -> DataFrame:
    """One row per version of each key's records."""
    return table.read().where("opens").select(*HISTORY_COLUMNS)


def catalog_history_scd2(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per version of each key's records; a version opens when content changes.

    The history is a stored table. Run again with the same ``out_dir`` after more files have landed, only
    these are read and merged; without new files nothing changes.
    """
    table = history_table(spark, out_dir or fresh_path(spark, "catalog_history"))
    merge_history(table, feed_lines(spark, root), landed_files(feed_files(spark, root)))
    return history_rows(table)


# ---------------------------------------------------------------- upserted catalog

CATALOG_COLUMNS = ["file_path", "modified_at", *WIDE]


def catalog_table(spark: SparkSession, root: str, parts: int = DEFAULT_PARTS) -> KeyedTable:
    """The stored catalog: each key's rows from the last landed file that holds a record of it."""
    return KeyedTable(spark, root, "NDC", f"file_path string, modified_at timestamp, {M25.wide_ddl()}", parts)


def upsert_files(catalog: DataFrame | None, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Merge newly landed feed files into a catalog of ``file_path, modified_at, *WIDE`` rows.

    ``lines`` holds the lines of the new files and ``files`` their listing rows
    (``file_path, modified_at``; lines of files missing from it are ignored). For
    each key with a record in a new file, the newest such file in landing order
    (modification time, equal times to the smaller path) competes with the file
    the key's catalog rows came from; when it lands later, the key's rows are
    replaced by the file's joined rows. Files may arrive in any order: an older
    file arriving late never replaces newer rows, so merging files one by one
    in any order ends in the catalog built from all of them at once.
    """
    # The window runs over the listing, one row per file.
    listed = files.select("file_path", "modified_at", F.row_number().over(Window.orderBy(*landing_order())).alias("_r"))
    recs = R.record_lines(lines).join(listed, "file_path")
    newest = recs.groupBy("NDC").agg(F.max("_r").alias("_r")).join(listed, "_r").drop("_r")
    if catalog is None:
        winners = newest
    else:  # a key's rows all come from one file
        current = catalog.groupBy("NDC").agg(F.max("file_path").alias("_path"), F.max("modified_at").alias("_time"))
        later = (F.col("_time").isNull() | (F.col("modified_at") > F.col("_time"))
                 | ((F.col("modified_at") == F.col("_time")) & (F.col("file_path") < F.col("_path"))))
        winners = newest.join(current, "NDC", "left").where(later).select("NDC", "file_path", "modified_at")
    chosen = recs.join(winners.select("NDC", "file_path"), ["NDC", "file_path"], "left_semi")
    fresh = A.assemble(chosen, ["file_path", "NDC"]).join(listed, "file_path").select(*CATALOG_COLUMNS)
    if catalog is None:
        return fresh
    kept = catalog.join(winners.select("NDC"), "NDC", "left_anti").select(*CATALOG_COLUMNS)
    return kept.unionByName(fresh)


def merge_catalog(table: KeyedTable, lines: DataFrame, landed: DataFrame, version: int | None = None) -> None:
    """Merge the landed files that ``table`` doesn't hold yet; see ``upsert_files``."""
    files = new_files(table, lines, landed, version)
    keys = R.record_lines(lines).join(files, "file_path")
    table.merge(keys, files, lambda held: upsert_files(held, lines, files), version)


def catalog_upsert_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per key, the joined rows from the last landed file that holds a record of it.

    The catalog is a stored table. Run again with the same ``out_dir`` after more files have landed, only
    these are merged, and only the key partitions they touch are rewritten; a failed merge leaves the table as it was.
    """
    table = catalog_table(spark, out_dir or fresh_path(spark, "catalog"))
    merge_catalog(table, feed_lines(spark, root), landed_files(feed_files(spark, root)))
    return table.read().select("file_path", *WIDE)


def generic_equivalence_groups(spark: SparkSession, root: str) -> DataFrame:
    """Families of keys linked by a shared non-empty GPI code or ingredient name."""
    lines = feed_lines(spark, root)
    g = R.parse_type(lines, "G1").select("NDC", F.concat(F.lit("g:"), F.col("GPICode")).alias("value"),
                                         (F.col("GPICode") != "").alias("ok"))
    p = R.parse_type(lines, "P01").select("NDC", F.concat(F.lit("p:"), F.col("GenericIngredientName")).alias("value"),
                                          (F.col("GenericIngredientName") != "").alias("ok"))
    both = g.unionByName(p)
    nodes = both.select(F.col("NDC").alias("node")).distinct()
    edges = both.where("ok").select(F.col("NDC").alias("node"), "value")
    labels = min_label_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("NDC"), F.col("label").alias("group_id"),
                                              "group_size")
