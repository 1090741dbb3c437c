"""Dense, gap-free row ids in a global sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted (Spark's distributed sort),
each row records its position inside its partition, and the sorted table is
checkpointed: range bounds are sampled, so they must not be recomputed after an
executor loss. A tiny table of per-partition row counts (one row per partition)
then gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits



def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = 0..n-1 following ``order``; fully equal rows take either order."""
    cols = df.columns
    # A unique tiebreaker lets the range partitioner split long runs of equal rows.
    ranked = df.withColumn("_tb", F.monotonically_increasing_id()).orderBy(*order, F.col("_tb"))
    ranked = materialize(ranked.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS).alias("_part")
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranked.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted table: bounded by the partition count, not the rows.
    return (ranked.withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
            .join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_off") + local).cast("bigint").alias(id_col)))


def totals_before(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``order`` (a column without repeats) and the totals of ``columns`` over all rows with a smaller one."""
    ranked = materialize(df.select(order, *columns).orderBy(order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranked.join(F.broadcast(offsets), "_part").select(
        order, *[(F.col(f"_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(c) for c in columns])
