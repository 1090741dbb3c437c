"""Connected components of a bipartite graph by min-label hooking and pointer jumping.

Nodes are keys; two keys are linked when they share a value (an attribute node).
Every key starts labelled with itself; a label is always a key of the same
component and never grows. Each round:

1. every value takes the least label among its keys, and every key the least
   label among its values (its candidate);
2. every label takes the least candidate among the keys that carry it, and all
   of those keys move to it (hooking), so a whole tree of keys follows the best
   link any of its members found, not only the member that found it;
3. labels jump once along themselves (a key takes its label's label).

Hooking and jumping together make the number of rounds grow with the logarithm
of the component diameter rather than with the diameter. The loop ends when no
label changes; each round's labels are checkpointed so lineage stays short. All
steps are joins and partially aggregated minimums, so a value or label shared by
a large share of keys is never sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.session import materialize


def _round(edges: DataFrame, label: DataFrame, node: str, value: str) -> DataFrame:
    """One hooking round: ``node, label`` -> ``node, _old, label``."""
    vmin = edges.join(label, node).groupBy(value).agg(F.min("label").alias("_vl"))
    cand = edges.join(vmin, value).groupBy(node).agg(F.min("_vl").alias("_nl"))
    step = label.join(cand, node, "left").select(
        node, F.col("label").alias("_old"),
        F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("_c"))
    hook = step.groupBy(F.col("_old").alias("_hl")).agg(F.min("_c").alias("_h"))
    hooked = step.join(hook, step["_old"] == hook["_hl"], "left").select(
        node, "_old", F.least(F.col("_c"), F.coalesce(F.col("_h"), F.col("_c"))).alias("label"))
    hop = hooked.select(F.col(node).alias("_l"), F.col("label").alias("_ll"))
    return hooked.join(hop, hooked["label"] == hop["_l"], "left").select(
        node, "_old", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node", value: str = "value",
                         max_rounds: int | None = None) -> DataFrame:
    """``nodes(node)``, ``edges(node, value)`` -> ``node, label`` (least node of its component).

    Rounds go on until no label changes. With ``max_rounds``, needing more of them is an error.
    """
    rounds = 0
    edges = materialize(edges.select(node, value).distinct())
    label = materialize(nodes.select(node).distinct().withColumn("label", F.col(node)))
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        nxt = materialize(_round(edges, label, node, value))
        changed = nxt.where(F.col("label") != F.col("_old")).limit(1).count()
        label = nxt.drop("_old")
        if changed == 0:
            return label
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
