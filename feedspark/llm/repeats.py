"""Exact search for repeated windows by content-defined anchors: the steps that dedup operators share.

Every window of a fixed length picks one anchor inside it by its content alone, so equal windows
pick the same anchor at the same place, wherever they stand. Neighbouring windows mostly pick the
same anchor; a *region* is such a row of windows with the text they cover, and each window belongs
to one region. Comparing regions then finds every repeated window while only one row per region
is shuffled:

* ``key`` names the anchor; windows can only be equal in regions with equal keys;
* ``ctx`` and ``proof`` name the whole region, by 96 bits of two hashes; regions that share both are equal;
* regions that share a key but not their ctx are compared in detail by the operator.

Copies within a few megabytes of text are settled before the shuffle, so a passage that many documents share
sends one row for these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm import text as T

SETTLED_BYTES = 8 << 20  # of texts whose copies are settled before the shuffle
REGION = ["route", "key", "ctx", "proof", "_id", "_th", "start", "end", "at", "many", "done"]
REGION_SCHEMA = "route long, key long, ctx long, proof int, _id long, _th long, start long, end long, at long, many boolean, done boolean"
SPAN_SCHEMA = "key long, _id long, _th long, start long, end long, at long, open boolean"


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def settle(r: dict[str, np.ndarray], later_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by key, ctx, proof and id: which are covered, which stand for the others of their region,
    which of these have copies, and whose key has further regions.

    ``later_only``: a region is covered only by an equal one of a lesser id; else by any other.
    Rows that are not covered stand for themselves, and so does the first row of each region.
    """
    n = len(r["key"])
    new_key = np.append(True, r["key"][1:] != r["key"][:-1])[:n]
    new_ctx = new_key | np.append(True, (r["ctx"][1:] != r["ctx"][:-1]) | (r["proof"][1:] != r["proof"][:-1]))[:n]
    first = np.flatnonzero(new_ctx)
    size = np.diff(np.append(first, n))
    run = np.cumsum(new_ctx) - 1
    many = np.add.reduceat(r["many"].astype(np.int64), first) > 0 if n else np.zeros(0, bool)
    covered = r["_id"] > r["_id"][first][run] if later_only else ((size > 1) | many)[run]
    if not n:
        return covered, covered, covered, covered
    stands = ~covered
    stands[first] = True
    of_key = np.cumsum(new_key)[first] - 1
    return covered, stands, ((size > 1) | many)[run], (np.bincount(of_key)[of_key] > 1)[run]


def _merged(r: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Covered regions joined into spans where they touch."""
    order = np.lexsort((r["start"], r["_th"], r["_id"]))
    r = {k: v[order] for k, v in r.items()}
    n = len(order)
    apart = np.append(True, (r["_id"][1:] != r["_id"][:-1]) | (r["_th"][1:] != r["_th"][:-1]) | (r["start"][1:] > r["end"][:-1]))[:n]
    first = np.flatnonzero(apart)
    out = {k: v[first] for k, v in r.items()}
    if n:
        out["end"] = np.maximum.reduceat(r["end"], first)
    return out


def regions(docs: DataFrame, find: Callable, later_only: bool) -> DataFrame:
    """``docs(_id, _th, text)`` -> region rows; ``find(data, offsets)`` gives row, start, end, at, key, ctx and proof arrays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            ids, hashes = (batch.column(c).to_numpy() for c in ("_id", "_th"))
            for first, last in T.slices(offsets, SETTLED_BYTES):
                parts = []
                for a, b in T.slices(offsets[first: last + 1] - offsets[first]):
                    a, b = a + first, b + first
                    row, *rest = find(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                    parts.append([row + a, *rest])
                yield from settled(ids, hashes, *(np.concatenate(x) for x in zip(*parts)))

    def settled(ids: np.ndarray, hashes: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray,
                key: np.ndarray, ctx: np.ndarray, proof: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, ctx = (key >> np.uint64(16)).view(np.int64), ctx.view(np.int64)  # 48 bits lead regions together: less to shuffle
        order = np.lexsort((ids[row], proof, ctx, key))
        row = row[order]
        r = {"key": key[order], "ctx": ctx[order], "proof": proof[order], "_id": ids[row], "_th": hashes[row], "start": start[order], "end": end[order],
             "at": at[order], "many": np.zeros(len(row), bool)}
        covered, stands, r["many"], _ = settle(r, later_only)
        spans = _merged({k: v[covered] for k, v in r.items()})
        for own, done in (({k: v[stands] for k, v in r.items()}, False), (spans, True)):
            route = own["_id"] ^ own["_th"] if done else own["key"]
            yield _batch({"route": route, **own, "done": np.full(len(route), done)}).select(REGION)

    return docs.select("_id", "_th", "text").mapInArrow(run, REGION_SCHEMA)


def whole_keys(batches: Iterable[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Batches sorted by key, cut so that no key is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def matches(found: DataFrame, later_only: bool) -> DataFrame:
    """Region rows -> covered spans, and (``open``) one region of each ctx whose key has several."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "route"):
            r = {c: table.column(c).to_numpy() for c in REGION}
            done = r.pop("done")
            settled = _merged({k: v[done] for k, v in r.items()})
            order = np.lexsort((r["_id"], r["proof"], r["ctx"], r["key"]))
            order = order[~done[order]]
            r = {k: v[order] for k, v in r.items()}
            covered, stands, _, others = settle(r, later_only)
            for own, is_open in ((settled, False), (_merged({k: v[covered] for k, v in r.items()}), False),
                                 ({k: v[stands & others] for k, v in r.items()}, True)):
                if len(own["key"]):
                    yield _batch({**{k: own[k] for k in ("key", "_id", "_th", "start", "end", "at")},
                                  "open": np.full(len(own["key"]), is_open)})

    return found.repartition("route").sortWithinPartitions("route").mapInArrow(run, SPAN_SCHEMA)


def packed(docs: DataFrame) -> DataFrame:
    """``docs(_id, _th, text, ...)`` with the text compressed for a shuffle, as ``packed``."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in T.slices(T.buffers(batch.column("text"))[1]):
                part = batch.slice(a, b - a)
                texts = T.pack([t.encode() if t else b"" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(texts, pa.binary())],
                                                 names=[*others, "packed"])

    kinds = dict(docs.dtypes)
    return docs.select(*others, "text").mapInArrow(run, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "packed binary"]))


def open_texts(docs: DataFrame, spans: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Rows that ``cut(_id, _th, text, regions)`` makes of the documents with open regions; these have all other columns of ``spans``.

    If ``docs`` are the ``packed`` texts that ``without_spans`` gets, one shuffle serves both, as both join all rows and columns.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, h, text, wanted in zip(*(batch.column(c) for c in ("_id", "_th", "packed", "wanted"))):
                if wanted.is_valid:
                    yield from cut(i.as_py(), h.as_py(), T.unpack(text.as_py()), wanted.as_py())

    columns = [c for c in spans.columns if c not in ("_id", "_th", "open")]
    wanted = spans.where("open").groupBy("_id", "_th").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    texts = docs if "packed" in docs.columns else packed(docs)
    return texts.join(wanted, ["_id", "_th"], "left").mapInArrow(run, schema)


def without_spans(texts: DataFrame, spans: DataFrame, keep: Callable) -> DataFrame:
    """``packed`` texts less their covered spans -> doc_id, n, n_removed, n_spans, kept (bytes), for every row.

    ``keep(text, starts, ends)`` gives the last four values.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(c) for c in ("packed", "starts", "ends"))):
                rows.append(keep(T.unpack(text.as_py()), np.array(starts.as_py() or [], np.int64), np.array(ends.as_py() or [], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_th"), *(pa.array([r[k] for r in rows], kind)
                 for k, kind in enumerate([pa.int64(), pa.int64(), pa.int64(), pa.binary()]))],
                names=["doc_id", "_th", "n", "n_removed", "n_spans", "kept"])

    covered = spans.groupBy("_id", "_th").agg(F.collect_list(F.struct("start", "end")).alias("s")).select(
        "_id", "_th", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))
    return texts.join(covered, ["_id", "_th"], "left").select("doc_id", "_th", "packed", "starts", "ends").mapInArrow(
        run, f"doc_id {dict(texts.dtypes)['doc_id']}, _th long, n long, n_removed long, n_spans long, kept binary")


def covered_mask(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge)[:n] > 0
