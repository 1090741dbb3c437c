"""Carry the last known value forward along each key's timeline, split for hot keys.

``carry_forward`` gives every row the last non-null ``value`` among earlier rows
(smaller ``order``) of the same key. A plain window partitioned by key would
send a hot key's whole timeline to one task, so the timeline is cut into global
order buckets of about ``bucket_rows`` rows each:

1. inside each (key, bucket), a running ``last(value, ignorenulls)`` window;
2. one summary row per (key, bucket): its last non-null value;
3. a window over the summaries (at most one row per bucket and key) carries the
   value into later buckets;
4. the carried value fills rows whose own bucket had nothing earlier.

Bucket bounds come from one aggregation (approximate quantiles of ``order``). A caller
that runs several carries over the same timeline computes the bucket column once
with ``order_buckets`` on the narrowest table that holds every ``order`` value
(for instance the raw log) and passes it as ``buckets``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 2_000_000


LONG_MIN = -(2**63)


def order_buckets(df: DataFrame, order: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Buckets of about ``bucket_rows`` rows each, between quantiles of ``order`` (a bigint).

    Quantiles follow the rows, so a few outlying values don't put all others into one bucket.
    Rows ordered at the smallest bigint (a "before everything" marker) go to bucket 0.
    """
    regular = df.where(F.col(order) > F.lit(LONG_MIN))
    buckets = math.ceil(regular.count() / bucket_rows)
    if buckets < 2:
        return F.lit(0).cast("bigint")
    shares = [k / buckets for k in range(1, buckets)]
    bounds = regular.agg(F.percentile_approx(order, shares, 10 * buckets).alias("b")).first()["b"]
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < F.col(order))).cast("bigint")


def carry_forward(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS, buckets: Column | None = None) -> DataFrame:
    """Add ``out`` = last non-null ``value`` of an earlier row with the same ``keys``.

    ``buckets``, when given, is a column from ``order_buckets`` over a table whose
    ``order`` range covers ``df``'s; otherwise it is computed from ``df``.
    """
    if buckets is None:
        buckets = order_buckets(df, order, bucket_rows)
    b = df.withColumn("_bucket", buckets)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.last(value, ignorenulls=True).over(inside))
    summary = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = b.join(carry, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_bucket", "_in", "_carry")


def running_total(df: DataFrame, order: str, value: str, out: str, buckets: Column) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over all rows with a smaller ``order``, which is unique.

    Each bucket sums its own rows; one total per bucket is carried into the later ones.
    """
    b = df.withColumn("_bucket", buckets)
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    totals = b.groupBy("_bucket").agg(F.sum(value).alias("_sum")).select("_bucket", F.sum("_sum").over(earlier).alias("_carry"))
    both = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return b.join(totals, "_bucket").withColumn(out, both).drop("_bucket", "_carry")
