"""Exact order statistics per key, without gathering a key's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedspark.session import materialize

DIGITS = 4  # decimal digits settled in one pass


def lower_median(values: DataFrame, key: str, value: str, digits: int, out: str, step: int = DIGITS) -> DataFrame:
    """``key`` and the value at rank ceil(n / 2) of its ``n`` values: whole numbers of at most ``digits`` digits.

    The median is found from its leading digits down. Each pass counts a key's remaining values by their next
    ``step`` digits and keeps those that share the digits at which the rank is reached. So a window sees at most
    10^step counts of a key, however many values or different values it has. Null values don't count.
    """
    counts = materialize(values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    wanted = counts.groupBy(key).agg(F.ceil(F.sum("_n") / 2).alias("_rank")).withColumn("_lead", F.lit(0).cast("long"))
    below = Window.partitionBy(key).orderBy("_next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = digits
    while left > 0:
        done, left = left, max(0, left - step)
        held, unit = F.floor(F.col(value) / F.lit(10 ** done)).cast("long"), F.lit(10 ** left)
        sums = (counts.join(wanted, key).where(held == F.col("_lead"))
                .groupBy(key, "_rank", F.floor(F.col(value) / unit).cast("long").alias("_next")).agg(F.sum("_n").alias("_n")))
        sums = sums.withColumn("_upto", F.sum("_n").over(below))
        reached = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
        wanted = sums.where(reached).select(key, (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_next").alias("_lead"))
    return wanted.select(key, F.col("_lead").alias(out))
