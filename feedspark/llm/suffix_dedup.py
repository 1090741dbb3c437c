"""Removal of long repeated strings with an enhanced suffix array and its common-prefix intervals.

A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else.
Anchors (see ``repeats``) are the positions with the least hash among those of a window, so one
suffix in about a hundred enters the suffix array, and only where regions share an anchor but
differ around it: the edges of copied passages.

Suffixes that start at anchors are sorted and the lengths of the common prefixes of neighbours
are scanned with a stack, which gives the tree of common-prefix intervals. Each interval holds
all occurrences of one string to the right of the anchor, not only neighbours. Its members are
then told apart by what stands to their left: those that share a long enough left extension form
a maximal repeat, and every occurrence is covered as far as its own longest match reaches.

A short line that many texts share can give an anchor many different surroundings. Those of such
an anchor are not compared all at once: a match of ``length`` bytes reaches far to the left of the
anchor, far to the right, or some way to both, so regions are listed by the text they have there
(see ``reaches``), and every two that match meet in a list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import repeats as R
from feedspark.llm import text as T
from feedspark.session import materialize

GRAM = 32  # bytes hashed at an anchor
REACHES = 4  # lists that a region of a common anchor can be in


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima of blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    ahead = np.minimum.accumulate(blocks.reshape(-1, width), axis=1).ravel()
    back = np.minimum.accumulate(blocks.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1: width - 1 + n])


def anchor_regions(length: int):
    """Finds the regions of one slice of texts (see ``repeats.regions``)."""
    gram = min(GRAM, length)

    def find(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        none = np.zeros(0, np.int64)
        if len(data) < length:
            return none, none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(np.int32)
        sums = T.byte_sums(data)
        at = np.arange(len(data) - gram + 1)
        hashes = T.range_hash(sums, at, at + gram)
        low = np.uint64(0xFFFFFFFF)  # the half of a value that tells its place
        least = sliding_least((hashes & ~low) | at.astype(np.uint64), length - gram + 1)  # of equal ones the first
        valid = np.ones(len(data), bool)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            valid[max(a, b - length + 1): b] = False
        starts = np.flatnonzero(valid)
        anchors = (least[starts] & low).astype(np.int64)
        first = np.append(True, (np.diff(starts) > 1) | (np.diff(anchors) != 0))[: len(starts)]
        begin = starts[first]
        end = starts[np.append(first[1:], True)[: len(starts)]] + length
        anchor = anchors[first]
        row = np.searchsorted(offsets, begin, "right") - 1
        ctx = T.mix(T.range_hash(sums, begin, end) + (anchor - begin).astype(np.uint64))
        proof = T.proofs(T.byte_sums(data, again=True), begin, end)
        return row, begin - offsets[row], end - offsets[row], anchor - begin, T.mix(hashes[anchor]), ctx, proof

    return find


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(rights: list[bytes], lefts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of at least ``length`` bytes around anchors: (right length, [(occurrence, left length)]).

    ``rights`` are suffixes from the anchor on, ``lefts`` the text before it, read backwards.
    Every interval of the suffix array is visited once, from the longest common prefix down.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    heights = [common(rights[a], rights[b]) for a, b in zip(order, order[1:])] + [-1]
    longest = max(map(len, lefts), default=0)
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of the open intervals
    for k, height in enumerate(heights):
        begin = k
        while stack and stack[-1][0] > height:
            prefix, begin = stack.pop()
            if prefix + longest >= length:
                yield from _left_extensions(order[begin: k + 1], lefts, prefix, length)
        if height >= 0 and (not stack or stack[-1][0] < height):
            stack.append((height, begin))


def _left_extensions(members: list[int], lefts: list[bytes], prefix: int, length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Groups of an interval's members whose left extensions make the repeat long enough."""
    members = sorted(members, key=lefts.__getitem__)
    shared = [0, *(common(lefts[a], lefts[b]) for a, b in zip(members, members[1:])), 0]
    group = []
    for k, member in enumerate(members):
        left = max(shared[k], shared[k + 1])
        if left + prefix >= length:
            group.append((member, left))
        if shared[k + 1] + prefix < length and group:  # the next member is preceded by other text
            yield prefix, group
            group = []
    if group:
        yield prefix, group


def reaches(length: int) -> list[tuple[int, int]]:
    """(bytes before the anchor, bytes from it on): every match of ``length`` bytes that holds an anchor has one of these."""
    most = length - min(GRAM, length)  # bytes before the anchor
    lefts = sorted({k * (most + 1) // REACHES for k in range(REACHES)})
    return [(left, length - after + 1) for left, after in zip(lefts, [*lefts[1:], most + 1])]


def surroundings(docs: DataFrame, found: DataFrame, length: int, common_from: int) -> DataFrame:
    """The text around the anchors of open regions -> key, _id, _th, anchor, left (backwards), right.

    Regions can only match under equal keys. An anchor with ``common_from`` regions or more has several keys.
    """

    def cut(i: int, h: int, text: bytes, wanted: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = []
        for w in wanted:
            start, anchor, end, keys = w["start"], w["start"] + w["at"], w["end"], [w["key"]]
            if w["common"]:
                keys = [int.from_bytes(hashlib.blake2b(b"%d %d " % (w["key"], left) + text[anchor - left: anchor + right], digest_size=8).digest(),
                                       "little", signed=True)
                        for left, right in reaches(length) if anchor - left >= start and anchor + right <= end]
            rows += [(key, i, h, anchor, text[start:anchor][::-1], text[anchor:end]) for key in keys]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()] * 2)],
                                             names=["key", "_id", "_th", "anchor", "left", "right"])

    regions = found.where("open")
    common = regions.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= common_from).select("key", F.lit(True).alias("common"))
    marked = regions.join(common, "key", "left").fillna(False, ["common"])
    return R.open_texts(docs, marked, cut, "key long, _id long, _th long, anchor long, left binary, right binary")


def repeated_spans(docs: DataFrame, length: int = 200, common_from: int = 1_000, texts: DataFrame | None = None) -> DataFrame:
    """``docs(_id, _th, text)`` -> _id, _th, start, end of bytes covered by repeated strings.

    ``texts`` are the same documents, ``packed``, if the caller has them.
    """
    found = materialize(R.matches(R.regions(docs, anchor_regions(length), False), False), release=True)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in R.whole_keys(batches):
            keys = table.column("key").to_numpy()
            lefts, rights = table.column("left").to_pylist(), table.column("right").to_pylist()
            ids, hashes, anchors = (table.column(c).to_pylist() for c in ("_id", "_th", "anchor"))
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
            out: dict[tuple, None] = {}
            for a, b in zip(edges, edges[1:]):
                for right, group in maximal_repeats(rights[a:b], lefts[a:b], length):
                    for member, left in group:
                        k = a + member
                        out[ids[k], hashes[k], anchors[k] - left, anchors[k] + right] = None
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["_id", "_th", "start", "end"])

    edges = surroundings(docs if texts is None else texts, found, length, common_from)
    detail = edges.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "_id long, _th long, start long, end long")
    return found.where("not open").select("_id", "_th", "start", "end").union(detail)


def _keep(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    if not len(starts):
        return len(text), 0, 0, text
    gone = R.covered_mask(len(text), starts, ends)
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs(doc_id, text)`` -> doc_id, _th, n (bytes), n_removed, n_spans, kept (the remaining bytes).

    A null text is empty. Repeated rows repeat each other, so long texts among them are removed.
    """
    rows = docs.select("doc_id", *T.row_keys(), "text")
    texts = R.packed(rows)
    return R.without_spans(texts, repeated_spans(rows, length, texts=texts), _keep)


def _keep_characters(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    """As ``_keep``, without the rest of a character that a removed string has cut."""
    *counts, kept = _keep(text, starts, ends)
    return *counts, kept.decode("utf-8", "ignore").encode()


def unrepeated_documents(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with their own columns, their texts without repeated strings; every row stays."""
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("doc_id"), *T.row_keys(), "text")
    texts = R.packed(rows)
    out = R.without_spans(texts, repeated_spans(rows, length, texts=texts), _keep_characters)
    return out.select("doc_id.*", F.col("kept").cast("string").alias("text")).select(*docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur more than once."""
    out = without_repeats(T.read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
