"""Access to the stored tables, each a Parquet dataset named ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fixed-width feed as a line table: ``file_path, line_no, line``."""
    return table(spark, root, "feed_lines")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The feed store's object listing: ``file_path, modified_at, size_bytes, etag``."""
    return table(spark, root, "feed_files")
