"""Commit markers for streams that write one output version per micro-batch.

A batch first writes its output folders, then a small marker naming its batch
id. Readers take the newest marked batch, so a version that was only partly
written (the batch failed and will be retried under the same id) is never read,
and finding the newest version reads the small marker log, not every version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "v bigint, part int, parts int"


def commit(spark: SparkSession, root: str, batch_id: int, touched: tuple[int | None, ...] | list[int | None] = (None,), parts: int | None = None) -> None:
    """Mark ``batch_id``'s output under ``root`` as complete.

    A table kept in ``parts`` key partitions also names the ones that the batch wrote.
    """
    rows = spark.createDataFrame([(batch_id, part, parts) for part in touched], LOG)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/_committed/batch={batch_id}")


def committed(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The markers under ``root`` (of batches older than ``before`` when given); None if there never was one."""
    try:
        log = spark.read.parquet(f"{root}/_committed")
    except AnalysisException as e:  # any other failure must not look like an empty log
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return log if before is None else log.where(F.col("v") < F.lit(before))


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id under ``root`` (older than ``before`` when given)."""
    log = committed(spark, root, before)
    return None if log is None else log.agg(F.max("v")).first()[0]
