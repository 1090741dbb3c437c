"""Price alerts over feed files as they land.

Each file gives a product at most one price. A product's prices are kept in landing order in a stored
table (``feedspark.stored``), each beside the one before it; where the two differ there is an
alert. A file may be read long after later ones: its prices then go between known ones, which raises,
corrects or withdraws alerts. So the alerts depend on the files only, not on how they fall into batches,
and a restart neither repeats nor loses one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.plans import history as H
from feedspark.plans.prices import valid_prices
from feedspark.plans.snapshots import LANDING_PREFIX
from feedspark.session import materialize
from feedspark.stored import DEFAULT_PARTS, KeyedTable
from feedspark.streaming.feeds import lines_stream

ALERT_COLUMNS = ["file_path", "NDC", "price", "prev_file_path", "prev_price"]


def price_table(spark: SparkSession, root: str, parts: int = DEFAULT_PARTS) -> KeyedTable:
    """One row per product and file with a price of it.

    ``alert`` tells whether the price differs from the one before; ``changed_in`` is the version that last changed this
    comparison, and ``raised`` whether there has ever been an alert.
    """
    return KeyedTable(spark, root, "NDC", "NDC string, file_path string, modified_at timestamp, price double, prev_file_path string, "
                      "prev_price double, alert boolean, changed_in bigint, raised boolean", parts)


def file_prices(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The WAC price that each file gives a product: the latest valid date's, the highest on ties."""
    valid = valid_prices(lines, by_file=True).where(F.col("code") == "Q01").join(files, "file_path")
    latest = valid.groupBy("NDC", "file_path", "modified_at").agg(F.max(F.struct("date", "price")).alias("p"))
    return latest.select("NDC", "file_path", "modified_at", "p.price")


def merge_prices(table: KeyedTable, lines: DataFrame, landed: DataFrame, version: int) -> None:
    """Add the prices of newly landed files and compare them, and the ones after them, anew."""
    files = H.new_files(table, lines, landed, version)
    new = materialize(file_prices(lines, files))

    def compared(held: DataFrame) -> DataFrame:
        # A key has one row per file, so no window partition grows with its price records.
        order = Window.partitionBy("NDC").orderBy(*H.landing_order())
        rows = (held.withColumnsRenamed({"prev_file_path": "_path", "prev_price": "_price"}).unionByName(new, allowMissingColumns=True)
                .withColumn("prev_file_path", F.lag("file_path").over(order)).withColumn("prev_price", F.lag("price").over(order)))
        same = (F.col("changed_in").isNotNull() & F.col("_path").eqNullSafe(F.col("prev_file_path"))
                & F.col("_price").eqNullSafe(F.col("prev_price")))
        rows = rows.withColumn("changed_in", F.when(same, F.col("changed_in")).otherwise(F.lit(version)).cast("bigint"))
        rows = rows.withColumn("alert", F.coalesce(F.col("price") != F.col("prev_price"), F.lit(False)))
        return rows.withColumn("raised", F.coalesce("raised", F.lit(False)) | F.col("alert")).select(*held.columns)

    table.merge(new, files, compared, version)


def price_alerts(table: KeyedTable) -> DataFrame:
    """Every price that differs from the product's price in the last earlier file that has one."""
    return table.read().where("alert").select(*ALERT_COLUMNS)


def alert_changes(table: KeyedTable, after: int) -> DataFrame:
    """What happened to the alerts since version ``after``: those raised or corrected, and those withdrawn (``alert`` false)."""
    return table.read().where(F.col("raised") & (F.col("changed_in") > after)).select(*ALERT_COLUMNS, "alert")


def price_alert_stream(spark: SparkSession, source: str, listing: DataFrame | Callable[[], DataFrame], out_dir: str,
                       checkpoint: str, prefix: str = LANDING_PREFIX, files_per_batch: int | None = None) -> None:
    """Merge each batch of arriving landing files into the price table under ``out_dir``.

    ``listing`` gives the files' landing times, or is a function that returns the current listing for each batch.
    """
    table = price_table(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        current = listing() if callable(listing) else listing
        merge_prices(table, batch, H.landed_files(current, prefix), batch_id)

    query = (lines_stream(spark, source, prefix, files_per_batch).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
