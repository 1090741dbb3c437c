"""Benchmark decontamination: SimHash windows of item size, checked by weighted shingles.

Every benchmark item gets a 64-bit SimHash of its words, and so does every window of item
size in every whole document. Items of similar length share one window size; a long item has
several consecutive windows, each of which leads to the whole item around it. A window is a
candidate for an item if their fingerprints differ in at most ``radius`` bits. A multi-index
finds all of these: the fingerprint is cut into four blocks of 16 bits, and of two
fingerprints within the radius at least one block differs in at most ``radius // 4`` bits, so
a table of the block values that near to an item's lets none pass. The candidates' text is
then compared with the item itself: similarity is the weight of common word shingles over
the weight of all, a shingle weighing as much as it has letters, in the best placed window.

The benchmark is a stated query set: items are taken in blocks of ``item_block``, each small
enough to send to every task, and each block is held against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import text as T

BLOCKS = 4


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes in lower case, offsets, word starts, ends, hashes) of one text."""
    data, offsets = T.buffers(pa.array([text]))
    data = T.LOWER[data]
    starts, ends, _ = T.word_spans(data, offsets)
    return data, offsets, starts, ends, T.word_hashes(data, starts, ends)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype("<u8").view(np.uint8)).reshape(-1, 64)


def simhash(bit_sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints from the number of ones per bit among ``size`` words."""
    return np.packbits((bit_sums > size // 2).ravel()).view("<u8")


def window_simhashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` words; sums are running counts of ones modulo 256."""
    return simhash(sums[size:] - sums[:-size], size)


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """Ones per bit among the words before each place, modulo 256: sums of all rows in step, then of the rows before."""
    width = int(len(hashes) ** 0.5) + 1
    sums = np.zeros((-(-(len(hashes) + 1) // width) * width, 64), np.uint8)
    sums[1: len(hashes) + 1] = _bits(hashes)
    rows = sums.reshape(-1, width, 64)
    for k in range(1, width):
        rows[:, k] += rows[:, k - 1]
    rows[1:] += np.cumsum(rows[:-1, -1], axis=0, dtype=np.uint8)[:, None]
    return sums[: len(hashes) + 1]


def near_values(value: int, distance: int) -> np.ndarray:
    """All 16-bit values that differ from ``value`` in at most ``distance`` bits."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << 16, dtype=np.uint16) ^ np.uint16(value)) <= distance)


class Items:
    """A block of benchmark items, indexed for search."""

    def __init__(self, items: list[tuple[object, str]], radius: int, shingle: int, longest: int = 255):
        self.radius, self.shingle = radius, shingle
        found = []
        for item, text in items:
            data, _, starts, ends, hashes = words_of(text)
            if len(hashes):
                found.append((len(hashes), item, hashes, self.weights(hashes, ends - starts)))
        found.sort(key=lambda x: x[0])
        # Counts are kept modulo 256, so a long item is searched by all its parts of ``longest`` words, the last one at its end.
        pieces = [(min(x[0], longest), at, x) for x in found for at in sorted({*range(0, x[0] - longest, longest), max(x[0] - longest, 0)})]
        #: size of windows -> ((first word in the item, item), fingerprints, block table)
        self.groups: list[tuple[int, list, np.ndarray, np.ndarray]] = []
        self.shingles = np.array(sorted({h for x in found for h in x[3]}), np.uint64)
        self.low = np.zeros(1 << 16, bool)  # low bits of these hashes, to pass over most others quickly
        self.low[self.shingles & np.uint64(0xFFFF)] = True
        while pieces:
            size = pieces[0][0]
            group = [(at, x) for n, at, x in pieces if n <= size * 1.1]
            pieces = pieces[len(group):]
            marks = np.array([simhash(_bits(x[2][at: at + size]).sum(axis=0)[None], size)[0] for at, x in group], np.uint64)
            table = np.zeros((BLOCKS, 1 << 16), bool)
            for mark in marks:
                for k in range(BLOCKS):
                    table[k, near_values((int(mark) >> 16 * k) & 0xFFFF, radius // BLOCKS)] = True
            self.groups.append((size, group, marks, table))

    def weights(self, hashes: np.ndarray, lengths: np.ndarray) -> Counter:
        """Weight of each shingle; a text with fewer words is one shingle."""
        n = min(self.shingle, len(hashes))
        letters = np.convolve(lengths, np.ones(n, np.int64), "valid")
        out: Counter = Counter()
        for h, w in zip(T.shingle_hashes(hashes, n).tolist(), letters.tolist()):
            out[h] += w
        return out

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, tuple]]:
        """(first word of the window, its size, its place in the item, item) for fingerprints within the radius."""
        sums = running_bits(hashes)
        # A similar window has a shingle of some item: the first and cheapest part of the exact comparison.
        known = np.zeros(len(hashes) + 1, np.int64)
        shingles = T.shingle_hashes(hashes, self.shingle)
        maybe = np.flatnonzero(self.low[shingles & np.uint64(0xFFFF)])
        known[maybe[np.isin(shingles[maybe], self.shingles)] + 1] = 1
        np.cumsum(known, out=known)
        for size, group, marks, table in self.groups:
            if len(hashes) < size:
                continue
            prints = window_simhashes(sums, size)
            blocks = prints.view("<u2").reshape(-1, BLOCKS)
            near = table[0][blocks[:, 0]]
            for k in range(1, BLOCKS):
                near |= table[k][blocks[:, k]]
            at = np.flatnonzero(near)
            if size >= self.shingle:
                at = at[known[at + size - self.shingle + 1] > known[np.maximum(at - size // 16, 0)]]
            for mark, (place, item) in zip(marks, group):
                for k in at[np.bitwise_count(prints[at] ^ mark) <= self.radius].tolist():
                    yield k, size, place, item


def similarity(a: Counter, b: Counter) -> float:
    common = sum(min(w, b[h]) for h, w in a.items() if h in b)
    return common / max(sum(a.values()) + sum(b.values()) - common, 1)


def contaminated(docs: DataFrame, items: list[tuple[object, str]], threshold: float = 0.8, radius: int = 11,
                 shingle: int = 5) -> DataFrame:
    """``docs`` with columns _id, _th and text -> _id, _th, item_id, similarity, byte span of each leak."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Items(items, radius, shingle)
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            found: list[tuple] = []
            for a, b in T.slices(offsets):
                part, ends_at = T.LOWER[data[offsets[a]: offsets[b]]], offsets[a: b + 1] - offsets[a]
                starts, ends, rows = T.word_spans(part, ends_at)
                hashes = T.word_hashes(part, starts, ends)
                lengths = ends - starts
                best: dict[tuple, tuple] = {}
                tried: set[tuple] = set()
                for k, width, place, (size, item, _, weights) in index.candidates(hashes):
                    # A shortened item at the edge of a text is found by a window that reaches into the next one.
                    row = int(np.searchsorted(rows, k + width // 2, "right")) - 1
                    # The item may begin a little before or after the best fingerprint.
                    for first in {max(k - place, int(rows[row])), max(k - place - size // 16, int(rows[row]))}:
                        last = min(first + size, int(rows[row + 1]))
                        if last <= first or (first, item) in tried:
                            continue
                        tried.add((first, item))
                        s = similarity(index.weights(hashes[first:last], lengths[first:last]), weights)
                        if s >= threshold and s > best.get((row, item), (0.0,))[0]:
                            best[row, item] = s, int(starts[first] - ends_at[row]), int(ends[last - 1] - ends_at[row])
                found += [(a + row, item, *what) for (row, item), what in best.items()]
            take = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(take), batch.column("_th").take(take), pa.array([f[1] for f in found], pa.int64()),
                 *(pa.array([f[k] for f in found], kind) for k, kind in ((2, pa.float64()), (3, pa.int64()), (4, pa.int64())))],
                names=["_id", "_th", "item_id", "similarity", "start", "end"])

    return docs.select("_id", "_th", "text").mapInArrow(
        run, "_id long, _th long, item_id long, similarity double, start long, end long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, item_block: int = 2_000) -> DataFrame:
    """``docs(doc_id, text)``, ``benchmark(item_id, text)`` -> doc_id, _th, item_id, similarity, start, end (bytes).

    One row per document and item found in it, at its best place. Null and empty texts leak
    nothing, and null and empty items are found nowhere.
    """
    rows = docs.select(*T.row_keys(), "text")
    out = None
    block: list[tuple[object, str]] = []
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    for r in items.orderBy("item_id", "text").toLocalIterator():
        block.append((r[0], r[1]))
        if len(block) == item_block:
            found, block = contaminated(rows, block, threshold), []
            out = found if out is None else out.unionAll(found)
    if block or out is None:
        found = contaminated(rows, block, threshold)
        out = found if out is None else out.unionAll(found)
    return out.withColumn("doc_id", F.when(F.col("_id") != -(1 << 63), F.col("_id")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark, threshold).select("_id", "_th").distinct()
    rows = docs.select(*T.row_keys(), F.struct("*").alias("_row"))  # the input may have an _id of its own
    return rows.join(leaks, ["_id", "_th"], "left_anti").select("_row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document, with its place and similarity."""
    return benchmark_leaks(T.read_table(spark, tables_dir, "documents"), T.read_table(spark, tables_dir, "benchmark")
                           ).select("doc_id", "item_id", "similarity", "start", "end")
