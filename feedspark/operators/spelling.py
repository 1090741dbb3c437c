"""Names that differ by a few characters, found without comparing every pair.

If two names are at most d edits apart, leaving out at most d characters of each can make them equal. So every
name is listed under all texts it becomes that way, and only names that share such a text are compared. Few
unrelated names do, whatever words they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, characters: int) -> Column:
    """Every text that ``name`` becomes without up to ``characters`` of its characters, itself included."""
    out = level = F.array(name)
    for _ in range(characters):
        level = F.array_distinct(F.flatten(F.transform(level, lambda t: F.when(t == "", F.array(t)).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.char_length(t))))))))
        out = F.concat(out, level)
    return F.array_distinct(out)


def similar_pairs(names: DataFrame, name: str, max_distance: int) -> DataFrame:
    """``name_a < name_b, distance`` of all different names at most ``max_distance`` edits apart.

    An edit inserts, removes or replaces one character. Null names have no partners. A name of n characters is listed
    under about n^max_distance / 2 texts, which Spark's size estimates don't see: so the lists are joined by
    sorting, as they could be far too large to send to every executor.
    """
    listed = names.where(F.col(name).isNotNull()).select(F.col(name).alias("name")).distinct().select(
        "name", F.explode(shortened(F.col("name"), max_distance)).alias("text")).select("name", F.xxhash64("text").alias("text"))
    a, b = listed.withColumnRenamed("name", "name_a"), listed.withColumnRenamed("name", "name_b")
    met = a.join(b.hint("merge"), "text").where("name_a < name_b").select("name_a", "name_b").distinct()
    return met.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= max_distance)
