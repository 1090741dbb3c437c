"""File-arrival notifications: flattening, matching to the feed store, and per-file exports.

A notification carries zero or more records, each naming a bucket and an object
key. Every record is handled (not just the first) and keeps its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.layout import M25
from feedspark.operators import assemble as A
from feedspark.operators.numbering import dense_ids
from feedspark.session import fresh_path, materialize
from feedspark.sinks.files import write_column_json
from feedspark.sources.tables import feed_files, feed_lines, table

PAYLOAD_SCHEMA = ("struct<Records: array<struct<eventTime: string, eventName: string, "
                  "s3: struct<bucket: struct<name: string>, object: struct<key: string, sequencer: string>>>>>")
WIDE = M25.wide_names()


def event_records(events: DataFrame) -> DataFrame:
    """One row per notification row and element of ``payload.Records``."""
    parsed = events.select("event_id", "received_at", F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    rec = parsed.select("event_id", "received_at", F.posexplode("p.Records").alias("pos", "r"))
    return rec.select("event_id", "received_at", F.col("pos").cast("int"),
                      F.col("r.s3.bucket.name").alias("bucket"), F.col("r.s3.object.key").alias("object_key"),
                      F.col("r.eventName").alias("event_name"))


def arrival_event_records(spark: SparkSession, root: str) -> DataFrame:
    """Arrival notifications flattened to one row per announced object."""
    return event_records(table(spark, root, "arrival_events"))


ARRIVAL_EVENT_RECORDS_SQL = """
WITH p AS (SELECT event_id, received_at, CAST(json_extract(payload, '$.Records') AS JSON[]) AS recs FROM arrival_events),
u AS (SELECT event_id, received_at, unnest(range(len(recs))) AS pos, recs FROM p)
SELECT event_id, received_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(recs[pos + 1], '$.s3.bucket.name') AS bucket,
       json_extract_string(recs[pos + 1], '$.s3.object.key') AS object_key,
       json_extract_string(recs[pos + 1], '$.eventName') AS event_name
FROM u
"""


def unmatched_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Announced object keys that no stored feed file has, with how many notifications named them."""
    recs = event_records(table(spark, root, "arrival_events"))
    files = feed_files(spark, root).select(F.col("file_path").alias("object_key"))
    missing = recs.join(files, "object_key", "left_anti")
    return missing.groupBy("object_key").agg(F.count_distinct("event_id").cast("bigint").alias("notifications"))


UNMATCHED_ARRIVALS_SQL = f"""
SELECT object_key, count(DISTINCT event_id) AS notifications FROM ({ARRIVAL_EVENT_RECORDS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM feed_files f WHERE f.file_path = r.object_key)
GROUP BY object_key
"""


def arrival_to_file_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between a file's modification and the receipt of its notification record."""
    recs = event_records(table(spark, root, "arrival_events"))
    files = feed_files(spark, root).select(F.col("file_path").alias("object_key"), "modified_at")
    j = recs.join(files, "object_key")
    first = j.groupBy("event_id", "pos").agg(F.min_by(F.struct("object_key", "modified_at"), "received_at").alias("f"),
                                            F.min("received_at").alias("received_at"))
    secs = (F.unix_micros("received_at") - F.unix_micros("f.modified_at")) / F.lit(1_000_000.0)
    return first.select("event_id", "pos", F.col("f.object_key").alias("file_path"), secs.alias("latency_seconds"))


ARRIVAL_TO_FILE_LATENCY_SQL = f"""
SELECT event_id, pos, any_value(object_key) AS file_path,
       (epoch_us(min(received_at)) - epoch_us(any_value(modified_at))) / 1000000.0 AS latency_seconds
FROM ({ARRIVAL_EVENT_RECORDS_SQL}) r JOIN feed_files f ON f.file_path = r.object_key
GROUP BY event_id, pos
"""


def announced_files(events: DataFrame) -> DataFrame:
    """Distinct object keys named by any record of the notifications."""
    return event_records(events).select(F.col("object_key").alias("file_path")).distinct()


def arrival_products(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per announced file: drop its first line, join records by key within the file, anchored on A1.

    Announced keys without lines simply select no lines, so the line table is not
    scanned separately to find which files have lines; the size check reads only
    the notifications."""
    files = announced_files(events)
    body = lines.join(files, "file_path", "left_semi").where(F.col("line_no") != 1)
    return A.wide_table(body, anchor="A1", by_file=True).select("file_path", *WIDE)


def export_column_documents(products: DataFrame, files: DataFrame, out_dir: str) -> None:
    """One column-oriented JSON document for each of ``files(file_path)``, in a folder per file.

    Processing a file again replaces its document, also when it no longer yields products."""
    order = [F.col(c).asc_nulls_last() for c in ["file_path", *WIDE]]
    numbered = dense_ids(products, order, "_gid")
    starts = numbered.groupBy("file_path").agg(F.min("_gid").alias("_start"))
    rows = numbered.join(starts, "file_path").withColumn("_row", F.col("_gid") - F.col("_start"))
    write_column_json(rows, "_row", WIDE, "file_path", files, out_dir)


def arrival_file_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each announced feed file, minus its first line, as an A1-anchored product table,
    also written as one column-oriented JSON document per file."""
    out_dir = out_dir or fresh_path(spark, "arrival_export")
    events, lines = table(spark, root, "arrival_events"), feed_lines(spark, root)
    products = materialize(arrival_products(events, lines))
    stored = lines.select("file_path").join(announced_files(events), "file_path", "left_semi").distinct()
    export_column_documents(products, stored, out_dir)
    return products


def _arrival_file_export_sql() -> str:
    from feedspark.functions import sql as S
    where = f" AND line_no <> 1 AND file_path IN (SELECT object_key FROM ({ARRIVAL_EVENT_RECORDS_SQL}))"
    return S.wide_join(S.records_sql(where=where), anchor="A1", by_file=True)


ARRIVAL_FILE_EXPORT_SQL = _arrival_file_export_sql()
