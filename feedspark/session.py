"""Session helpers: checkpoint location, and fresh output folders.

Lineage is cut with reliable checkpoints in the shared folder named by the
session's ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private folder, so tests and laptops work; on a cluster the
setting is required, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage the executors can reach"
            )
        root = tempfile.mkdtemp(prefix="feedspark-ckpt-")
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run's output."""
    return f"{checkpoint_root(spark)}/feedspark/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, release: bool = False) -> DataFrame:
    """Reliable, eager checkpoint: later stages read stable data and survive executor loss.

    ``release``: Spark deletes the shuffle files that led to it as soon as it is written.
    """
    checkpoint_root(df.sparkSession)
    return (_cleaned_up(df) if release else df).checkpoint(eager=True)


def _cleaned_up(df: DataFrame) -> DataFrame:
    """The same rows by a plan of their own, whose shuffle files go when it has run: Spark reads the setting when a plan is made."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_CONF, "false")
    conf.set(CLEANUP_CONF, "true")
    try:
        return df.select("*")
    finally:
        conf.set(CLEANUP_CONF, before)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's memory no longer holds what refers to them, which it may not look
    at for half an hour. Jobs of many steps call this between them, after ``materialize``.
    """
    spark.sparkContext._jvm.System.gc()
