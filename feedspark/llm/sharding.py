"""Shards of nearly equal bytes for indivisible groups, by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. Differencing keeps a
heap of partial partitions, each with one part per shard, and repeatedly joins the two
with the largest spread in opposite order, largest part to smallest, so that their
differences cancel.

Levels make it a Spark job: each task differences the groups it holds, which leaves one
partial partition per Arrow batch of groups. The same rule joins these, one short row of part
sizes each, in as many further rounds of tasks as it takes to leave ``LAST`` of them at most,
which the driver joins into the final shards. It never sees groups or documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.text import read_table
from feedspark.session import materialize


LAST = 1_000  # partial partitions that the driver joins at most
TOGETHER = 1_000  # partial partitions that a task joins in a round


def difference(partials: list[tuple[list[int], object]], parts: int) -> tuple[list[int], list[list[object]]]:
    """Join partial partitions into one: part sizes, and for each part its (partial, part) members.

    A partial is (sizes of its parts, name). Members are kept as a tree while joining and
    flattened once at the end, so a join costs O(parts), not the number of members.
    """
    heap = []
    for order, (sizes, name) in enumerate(partials):
        ranked = sorted(((s, p) for p, s in enumerate(sizes)), reverse=True)
        heap.append((ranked[-1][0] - ranked[0][0], order, [s for s, _ in ranked], [(name, p) for _, p in ranked]))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        joined = sorted(((a[k] + b[-1 - k], k) for k in range(parts)), reverse=True)
        members = [[in_a[k], in_b[-1 - k]] for _, k in joined]
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], order, [s for s, _ in joined], members))
        order += 1
    if not heap:
        return [0] * parts, [[] for _ in range(parts)]
    flat: list[list[object]] = []
    for root in heap[0][3]:
        found, stack = [], [root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack.extend(node)
            else:
                found.append(node)
        flat.append(found)
    return heap[0][2], flat


def _local(parts: int):
    """Difference one task's groups; each group gets a part of the task's partial partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Groups are joined a block at a time: memory is bounded by a block, not by the task.
        for batch in batches:
            sizes = batch.column("bytes").to_numpy()
            _, members = difference([([int(s)] + [0] * (parts - 1), k) for k, s in enumerate(sizes)], parts)
            part = np.zeros(len(sizes), np.int32)
            for p, found in enumerate(members):
                part[[k for k, own in found if own == 0]] = p
            block = np.full(len(sizes), int(batch.column("group")[0].as_py()) if len(sizes) else 0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("check"), pa.array(block), pa.array(part), batch.column("bytes")],
                names=["group", "check", "block", "part", "bytes"])

    return run


def _further(parts: int):
    """Join one task's partial partitions: where each of their parts goes in the joined ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("block").to_pylist()
            _, members = difference(list(zip(batch.column("sizes").to_pylist(), names)), parts)
            rows = [(block, part, names[0], k) for k, found in enumerate(members) for block, part in found]
            if rows:
                block, part, upper, place = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block, pa.int64()), pa.array(part, pa.int32()), pa.array(upper, pa.int64()), pa.array(place, pa.int32())],
                    names=["block", "part", "upper", "place"])

    return run


def _sizes(rows: DataFrame, block: str, part: str, parts: int) -> DataFrame:
    """One row per partial partition: ``block`` and the ``sizes`` of its parts."""
    return rows.groupBy(F.col(block).alias("block")).agg(
        F.array(*(F.sum(F.when(F.col(part) == p, F.col("bytes")).otherwise(0)) for p in range(parts))).alias("sizes"))


def place_parts(local: DataFrame, parts: int) -> DataFrame:
    """``local(block, part, bytes)`` -> block, part, shard, for every part of every partial partition."""
    blocks, steps = _sizes(local, "block", "part", parts), []
    while len(last := blocks.limit(LAST + 1).collect()) > LAST:
        blocks = materialize(blocks)
        tasks = max(1, blocks.count() // TOGETHER)
        step = materialize(blocks.repartition(tasks, "block").mapInArrow(_further(parts), "block long, part int, upper long, place int"))
        steps.append(step)
        moved = step.join(blocks, "block").withColumn("bytes", F.get("sizes", F.col("part")))
        blocks = _sizes(moved, "upper", "place", parts)
    _, members = difference([(r["sizes"], r["block"]) for r in sorted(last)], parts)
    placed = F.broadcast(local.sparkSession.createDataFrame(  # at most LAST blocks
        [(block, part, shard) for shard, found in enumerate(members) for block, part in found], "block long, part int, shard int"))
    for step in reversed(steps):
        placed = step.join(placed.toDF("upper", "place", "shard"), ["upper", "place"]).select("block", "part", "shard")
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` -> doc_id, size, text_crc32, group, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts none and shares
    the group of empty texts. ``slot`` numbers a shard's rows without gaps from 0. Repeated rows each keep
    a slot. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("group"),
        F.xxhash64(F.lit(7), F.coalesce(F.col(text), F.lit(""))).alias("check"))
    rows = materialize(rows)
    groups = rows.groupBy("group", "check").agg(F.sum("size").alias("bytes"))
    schema = "group long, check long, block long, part int, bytes long"
    local = materialize(groups.mapInArrow(_local(shards), schema))
    shard_of = local.join(place_parts(local, shards), ["block", "part"]).select("group", "check", "shard")
    sharded = materialize(rows.join(shard_of, ["group", "check"]).withColumn("_at", F.monotonically_increasing_id()))
    # Slots: rows are counted per partition and shard, and each partition starts where the ones before end.
    part = F.shiftright("_at", 33)
    counts = sharded.groupBy(part.alias("_part"), "shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part", "shard").orderBy("_at")
    return (sharded.withColumn("_part", part).withColumn("_k", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["_part", "shard"])
            .select("doc_id", "size", "text_crc32", "group", "shard", (F.col("_start") + F.col("_k")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes; equal texts stay together."""
    out = balanced_shards(read_table(spark, tables_dir, "documents"), 8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
