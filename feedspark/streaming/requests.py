"""Structured Streaming jobs over the product API request log.

The log arrives as Parquet files in ingestion order; a row may land hours after
rows with a larger ``seq``. A batch takes every file that is waiting, unless ``files_per_batch`` limits it.

- ``product_change_stream`` keeps the mergeable replay state (last whole-item
  write per key, last patch per key and attribute) as a stored table in key
  partitions and folds each batch into it. Because the fold is order-independent,
  late rows take effect at their own ``seq``. A batch rewrites only the partitions
  of the keys it changes, and a retried batch is harmless.
- ``request_hourly_counts_stream`` is a windowed count by UTC hour and route in
  complete mode, without a watermark, so late rows still update their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import keyed as K
from feedspark.session import materialize
from feedspark.stored import DEFAULT_PARTS, KeyedTable
from feedspark.streaming import versions as V
from feedspark.streaming.feeds import arriving

REQUEST_SCHEMA = ("seq bigint, received_at timestamp, ingested_at timestamp, httpMethod string, path string, "
                  "queryStringParameters map<string,string>, body string")
# A row without an attribute holds a key's last put or delete, any other the last patch of that attribute.
STATE_SCHEMA = (f"{K.KEY} string, attribute string, w struct<seq: bigint, op: string, attrs: map<string,variant>>, "
                "p struct<seq: bigint, value: variant>")


def _request_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return arriving(spark, REQUEST_SCHEMA, files_per_batch).parquet(source)


def store_table(spark: SparkSession, out_dir: str, parts: int = DEFAULT_PARTS) -> KeyedTable:
    return KeyedTable(spark, out_dir, K.KEY, STATE_SCHEMA, parts)


def _state(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where("attribute IS NULL").select(K.KEY, "w"), rows.where("attribute IS NOT NULL").select(K.KEY, "attribute", "p")


def _state_rows(state: tuple[DataFrame, DataFrame]) -> DataFrame:
    whole, patches = state
    return whole.unionByName(patches, allowMissingColumns=True).select(K.KEY, "attribute", "w", "p")


def product_change_stream(spark: SparkSession, items: DataFrame, source: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, parts: int = DEFAULT_PARTS) -> None:
    """Apply arriving requests to the stored state; the first batch also loads ``items``."""
    table = store_table(spark, out_dir, parts)
    no_files = spark.createDataFrame([], "file_path string")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if table.is_merged(batch_id):
            return
        changes = K.changes(K.classify(batch))
        if V.last_committed(spark, out_dir, before=batch_id) is None:
            changes = K.base_changes(K.store_from_items(items)).unionByName(changes)
        changes = materialize(changes)
        table.merge(changes, no_files, lambda present: _state_rows(K.merge_state(_state(present), K.fold(changes))), version=batch_id)

    q = (_request_stream(spark, source, files_per_batch).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Store rows as of the newest batch."""
    return K.store_rows(K.resolve(_state(store_table(spark, out_dir).read())))


def request_hourly_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                 files_per_batch: int | None = None) -> None:
    """Requests per UTC hour and route; each batch writes the full, updated counts."""
    s = _request_stream(spark, source, files_per_batch)
    counts = (s.groupBy(F.window("received_at", "1 hour").alias("w"),
                        K.route(F.col("httpMethod"), F.col("path")).alias("route"))
              .agg(F.count(F.lit(1)).alias("requests")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "route", F.col("requests").cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}"))
        V.commit(spark, out_dir, batch_id)

    q = (counts.writeStream.outputMode("complete").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts written by the newest committed batch."""
    last = V.last_committed(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/counts/batch={last}")
