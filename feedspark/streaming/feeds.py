"""Structured Streaming jobs driven by arriving feed files and listing rows.

Sources are folders where each arriving object is a new Parquet file (feed
lines of one feed file, or rows of the object listing). Every job checkpoints
its progress, runs with ``availableNow`` (process what has arrived, then stop),
and writes idempotently, so a restart neither loses nor repeats a file. A batch takes
every file that is waiting, so a backlog costs one pass over its lines, not one
batch per file; ``files_per_batch`` sets a limit where smaller batches are wanted:

- ``record_table_stream`` is a stateless projection written with Spark's
  exactly-once file sink;
- ``feed_file_stream`` assembles each file in ``foreachBatch`` and overwrites only
  the output partitions of the files in the batch, so a retried batch replaces
  its own output;
- ``text_feed_file_stream`` does the same for raw text files, reading each
  batch's files with exact line numbers;
- ``latest_snapshot_stream`` keeps the newest qualifying file in a one-row state
  table per batch and writes each run's snapshot into its own stamped folder;
  batches that write versions commit them with a marker (``versions``) and
  readers take the newest committed one;
- ``catalog_upsert_stream`` merges each batch of files into the stored keyed catalog
  (``feedspark.stored``), so a retried batch rewrites only its own version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedspark.layout import M25
from feedspark.operators import assemble as A
from feedspark.operators import records as R
from feedspark.plans import history as H
from feedspark.plans import snapshots as SN
from feedspark.session import materialize
from feedspark.sources.text import read_text_lines
from feedspark.streaming import versions as V

LINE_SCHEMA = "file_path string, line_no int, line string"
LISTING_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint, etag string"
WIDE = M25.wide_names()


def arriving(spark: SparkSession, schema: str, files_per_batch: int | None) -> DataStreamReader:
    """A reader of files as they arrive; without a limit a batch takes all that are waiting."""
    reader = spark.readStream.schema(schema)
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)


def lines_stream(spark: SparkSession, source: str, prefix: str, files_per_batch: int | None = None) -> DataFrame:
    return arriving(spark, LINE_SCHEMA, files_per_batch).parquet(source).where(F.col("file_path").startswith(prefix))


def record_table_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        prefix: str = SN.LANDING_PREFIX, files_per_batch: int | None = None) -> None:
    """Append the parsed records of each arriving landing file to a Parquet record table."""
    recs = R.stacked(lines_stream(spark, source, prefix, files_per_batch))
    q = (recs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_dir))
    q.awaitTermination()


def feed_file_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     prefix: str = SN.LANDING_PREFIX, files_per_batch: int | None = None) -> None:
    """Per arriving landing file: drop line 1, join records by key within the file
    anchored on A1, and write that file's rows to its own output partition."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        export_file_products(batch, out_dir)

    q = (lines_stream(spark, source, prefix, files_per_batch).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def export_file_products(lines: DataFrame, out_dir: str) -> None:
    """Drop each file's line 1, join records by key within the file anchored on A1,
    and overwrite only the output partitions of these files.

    Each file also gets one row with a null key, so that the earlier output of a file which
    no longer yields products is replaced too; ``read_partitioned_output`` leaves it out.
    Rows are gathered by file before they are written, so that many files at once don't each leave a
    piece in every task's output. The files are listed once, with their sizes: small ones need no
    search for hot keys, and the list also gives the rows with a null key."""
    body = lines.where(F.col("line_no") != 1)
    files = materialize(lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")))
    products = A.wide_table(body, anchor="A1", by_file=True, file_sizes=files).select("file_path", *WIDE)
    marks = files.select("file_path")
    (products.unionByName(marks, allowMissingColumns=True).hint("rebalance", F.col("file_path")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_path").parquet(out_dir))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def text_feed_file_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """``feed_file_stream`` over raw feed text files landing under ``source`` (a path or glob).

    The stream only notices which files arrived: it selects their path, so file
    contents are not read by the stream itself. Each batch then reads its files
    with the exact line-numbering text reader (a CR before the LF stays in the
    line) and exports them. Only the batch's paths reach the driver.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r[0] for r in batch.where(F.col("length") > 0).select("path").collect()]
        if paths:
            export_file_products(read_text_lines(spark, paths), out_dir)

    src = arriving(spark, BINARY_FILE_SCHEMA, files_per_batch).format("binaryFile").load(source).select("path", "length")
    q = (src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_partitioned_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The products of all exported files."""
    return spark.read.parquet(out_dir).where("NDC IS NOT NULL").select("file_path", *WIDE)


def latest_snapshot_stream(spark: SparkSession, listing_source: str, lines: DataFrame, out_dir: str,
                           checkpoint: str, run_ts: dt.datetime = SN.DEFAULT_RUN_TS,
                           prefix: str = SN.LANDING_PREFIX, table_name: str = SN.SNAPSHOT_TABLE,
                           files_per_batch: int | None = None) -> None:
    """On every batch of listing arrivals, rebuild the numbered snapshot of the newest
    qualifying file known so far, in a new stamped folder, and refresh the table."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = SN.landing_listing(batch, prefix)
        state_root = f"{out_dir}/state"
        previous = _previous_state(spark, out_dir, batch_id)
        known = arrived if previous is None else arrived.unionByName(previous)
        newest = SN.newest(known).join(known.select("file_path", "modified_at", "size_bytes"),
                                       ["file_path", "modified_at"])
        newest = newest.select("file_path", "modified_at", "size_bytes").limit(1)
        newest.write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")
        stored = spark.read.parquet(f"{state_root}/batch={batch_id}")
        if not stored.isEmpty():
            snaps = f"{out_dir}/snapshots"
            run_folder = f"{snaps}/batch={batch_id}"
            path = stored.first()["file_path"]
            snap = SN.numbered_snapshot(lines.where(F.col("file_path") == F.lit(path)), run_ts)
            folder = SN.snapshot_folder(run_folder, run_ts)
            SN.write_csv(SN.as_csv_text(snap), folder, mode="overwrite")
            snap.write.mode("overwrite").parquet(f"{out_dir}/typed/batch={batch_id}")
            SN.register_snapshot(spark, folder, table_name, f"{folder.rsplit('/', 1)[-1]}-batch-{batch_id}")
        V.commit(spark, out_dir, batch_id)

    src = arriving(spark, LISTING_SCHEMA, files_per_batch).parquet(listing_source)
    q = (src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _previous_state(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    last = V.last_committed(spark, out_dir, before=batch_id)
    if last is None:
        return None
    return spark.read.parquet(f"{out_dir}/state/batch={last}").select("file_path", "modified_at", "size_bytes")


def latest_snapshot_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows of the most recent run's snapshot. The remembered newest file only
    ever moves forward, so the newest committed batch wrote one if any batch did."""
    last = V.last_committed(spark, out_dir)
    if last is None:
        raise ValueError(f"no batch has been committed under {out_dir}")
    return spark.read.parquet(f"{out_dir}/typed/batch={last}").select(*SN.SNAPSHOT_COLUMNS)


def catalog_upsert_stream(spark: SparkSession, source: str, listing: DataFrame | Callable[[], DataFrame],
                          out_dir: str, checkpoint: str, prefix: str = SN.LANDING_PREFIX,
                          files_per_batch: int | None = None) -> None:
    """Merge each batch of arriving landing files into the keyed catalog.

    ``listing`` gives each file's modification time (and size; empty files are
    skipped). A DataFrame over files keeps the file list it was created with, so
    when the listing grows while the stream runs, pass a function that returns the
    current listing; it is called once per batch. Files may arrive out of landing
    order: a key's rows are only replaced by a file that landed later than the one
    they came from. A batch rewrites only the key partitions that its files touch.
    """
    table = H.catalog_table(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        current = listing() if callable(listing) else listing
        H.merge_catalog(table, batch, H.landed_files(current, prefix), batch_id)

    q = (lines_stream(spark, source, prefix, files_per_batch).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
