"""A Merkle manifest of a dataset: every row gets its digest, the root, and a proof that links the two.

Rows are leaves. The leaves of a group (a language, say) form a tree in which every ``fanout``
consecutive nodes become one, and the group roots form one more tree above them.

1. Leaves are numbered in order and cut into aligned blocks. A task builds the tree of its block.
2. Blocks then exchange subtree roots like a butterfly network: in each round the ``fanout`` blocks
   whose numbers differ in one digit only swap their current roots, and each of them hashes the
   common ancestor itself. After as many rounds as there are digits every block knows the group's
   root and all siblings on the way to it. No pass goes back down, and no task sees more than
   ``fanout`` roots at a time. Missing blocks at a group's end are filled up with empty ones, so
   every exchange has exactly ``fanout`` members and none is asked by many.
3. The group roots go through the same exchange.

A proof is kept as (left, right) for each level: the siblings before and after the node. Hashing
left + node + right level by level must give the root; a changed row gives another one.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.text import read_table
from feedspark.operators.numbering import dense_ids
from feedspark.session import materialize

PATH = "array<struct<left: string, right: string>>"
BLOCK_LEAVES = 4096  # about this many leaves are hashed in one piece


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_above(nodes: int, fanout: int) -> int:
    """How many times ``nodes`` nodes are joined until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def local_tree(leaves: list[str], fanout: int, levels: int) -> list[list[str]]:
    """The nodes of each level, from the leaves up."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([digest("".join(below[k: k + fanout])) for k in range(0, len(below), fanout)])
    return tree


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, nodes, at, node`` -> the same with ``root`` and ``path``, by butterfly rounds.

    ``tree`` names a tree, ``nodes`` is its number of nodes and ``at`` a node's number from 0.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    rounds = levels_above(most, fanout)
    digits = F.lit(0)  # each tree's own number of rounds
    for r in range(rounds):
        digits = digits + (F.col("nodes") > F.lit(fanout ** r)).cast("int")
    state = nodes.select("tree", "nodes", "at", F.col("node").alias("root"), F.array().cast(PATH).alias("path"),
                         digits.alias("rounds"))
    # Empty nodes up to the next power of the fanout.
    full = F.pow(F.lit(float(fanout)), F.col("rounds")).cast("long")
    filled = (state.where((F.col("at") == F.col("nodes") - 1) & (full > F.col("nodes")))
              .select("tree", "nodes", F.explode(F.sequence(F.col("nodes"), full - 1)).alias("at"),
                      F.lit(None).cast("string").alias("root"), "path", "rounds"))
    state = state.unionByName(filled)
    for r in range(rounds):
        step = fanout ** r
        digit = F.floor(F.col("at") / step) % fanout
        partners = state.where(F.col("rounds") > r).groupBy("tree", (F.col("at") - digit * step).alias("_meet")).agg(
            F.sort_array(F.collect_list(F.struct("at", "root", "nodes", "path", "rounds"))).alias("_m"))
        text = lambda keep: F.array_join(F.transform(F.filter("_m", keep), lambda m: m["root"]), "")
        met = partners.select("tree", F.explode("_m").alias("_own"), "_m",
                              F.when(F.exists("_m", lambda m: m["root"].isNotNull()),
                                     F.sha2(text(lambda m: m["root"].isNotNull()), 256)).alias("_up"))
        own = F.col("_own")
        level = F.struct(text(lambda m: m["at"] < own["at"]).alias("left"), text(lambda m: m["at"] > own["at"]).alias("right"))
        met = met.select("tree", own["nodes"].alias("nodes"), own["at"].alias("at"), F.col("_up").alias("root"),
                         F.concat(own["path"], F.array(level)).alias("path"), own["rounds"].alias("rounds"))
        state = materialize(met.unionByName(state.where(F.col("rounds") <= r)))
    return state.where(F.col("at") < F.col("nodes")).select("tree", "nodes", "at", "root", "path")


def merkle_manifest(rows: DataFrame, fields: list[str], group: str, key: str, fanout: int = 2,
                    received: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` -> key, leaf, subroot, root, proof (per level: left and right siblings), folded_root, verified.

    ``fields`` are hashed in this order. Leaves of a ``group`` stand in order of ``key``, then of their
    digest; groups in order of their value. Null keys and groups come first and are a value like any
    other. ``received`` replaces fields by what a receiver holds: ``folded_root`` is the root that his row
    gives with the original siblings, and ``verified`` tells whether it is the true one. Equal rows
    have equal leaves, each with its own proof. An empty table gives an empty result.
    """
    received = received or {}
    block = fanout ** max(1, levels_above(BLOCK_LEAVES, fanout))
    leaf, seen = (leaf_digest([c.get(f, F.col(f)) for f in fields]) for c in ({}, received))
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf"), seen.alias("seen"))
    leaves = leaves.withColumn("seen", F.when(F.col("seen") != F.col("leaf"), F.col("seen")))
    leaves = dense_ids(leaves, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")], "n")
    leaves = materialize(leaves)
    # A group's first number stands for the group from here on.
    groups = leaves.groupBy("group").agg(F.min("n").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    placed = (leaves.join(groups, leaves["group"].eqNullSafe(groups["group"]))
              .select("tree", "leaves", F.floor((F.col("n") - F.col("tree")) / block).alias("at"), "n", "key", "leaf", "seen"))

    def block_root(own: tuple, table: pa.Table) -> pa.Table:
        total = table.column("leaves")[0].as_py()
        tree = local_tree(table.sort_by("n").column("leaf").to_pylist(), fanout, levels_above(min(total, block), fanout))
        return pa.table({"tree": [own[0].as_py()], "nodes": [-(-total // block)], "at": [own[1].as_py()], "node": tree[-1]})

    roots = placed.select("tree", "leaves", "at", "n", "leaf").groupBy("tree", "at").applyInArrow(
        block_root, "tree long, nodes long, at long, node string")
    blocks = exchange(materialize(roots), fanout)
    tops = dense_ids(blocks.where("at = 0").select("tree", F.col("root").alias("node")), [F.col("tree")], "at")
    trees = groups.agg(F.count(F.lit(1)).alias("nodes"))
    above = exchange(tops.crossJoin(F.broadcast(trees))  # one row
                     .select(F.lit(0).alias("tree"), "nodes", "at", "node"), fanout)
    above = tops.join(above.select("at", F.col("root").alias("top"), F.col("path").alias("rest")), "at").drop("at", "node")
    upper = blocks.join(above, "tree").select("tree", "at", F.col("root").alias("subroot"), "top",
                                              F.concat("path", "rest").alias("path"))
    kind = dict(placed.dtypes)["key"]
    schema = (f"key {kind}, leaf string, subroot string, root string, proof {PATH}, folded_root string, verified boolean")

    def prove(table: pa.Table, upper_rows: pa.Table) -> pa.Table:
        table, known = table.sort_by("n"), upper_rows.to_pylist()[0]
        leaves, seen = table.column("leaf").to_pylist(), table.column("seen").to_pylist()
        tree = local_tree(leaves, fanout, levels_above(min(table.column("leaves")[0].as_py(), block), fanout))
        rest = [(p["left"], p["right"]) for p in known["path"]]
        proofs, folded = [], []
        for k, own in enumerate(leaves):
            proof = []
            for nodes in tree[:-1]:
                first = k - k % fanout
                proof.append(("".join(nodes[first:k]), "".join(nodes[k + 1: first + fanout])))
                k //= fanout
            proof += rest
            node = seen[len(proofs)] or own
            for left, right in proof:
                node = digest(left + node + right)
            proofs.append([{"left": a, "right": b} for a, b in proof])
            folded.append(node)
        size = len(leaves)
        return pa.table({"key": table.column("key"), "leaf": table.column("leaf"), "subroot": [known["subroot"]] * size,
                         "root": [known["top"]] * size,
                         "proof": pa.array(proofs, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
                         "folded_root": folded, "verified": [f == known["top"] for f in folded]})

    return (placed.groupBy("tree", "at").cogroup(upper.groupBy("tree", "at")).applyInArrow(prove, schema)
            .withColumnRenamed("key", key))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof digest, with a check of rows as a receiver might hold them.

    To show that changes are found, one document in seven arrives with one character more in ``n_chars``.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = {"n_chars": F.when(changed, F.col("n_chars").cast("long") + 1).otherwise(F.col("n_chars").cast("long"))}
    out = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", received=received)
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return out.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
