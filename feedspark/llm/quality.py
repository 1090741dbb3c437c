"""Quality rules: an isolation forest over rule statistics, calibrated on labelled rows.

Every document gets statistics that quality rules read (words, symbols, repeated lines and
windows, letter cases, word variety). An isolation forest splits the labelled documents on
random values of random statistics; a document that few splits set apart is an anomaly.
The path length below which documents are rejected comes from the labels: the value that
best separates good from bad documents among those that reject at most ``max_good_rejected`` of
the good.

Forest and threshold are fitted on every labelled document, and every whole text is scored.
An empty or null text has no words and fails the base rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import text as T
from feedspark.operators.numbering import totals_before
from feedspark.session import materialize

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
STATISTICS = ["symbol_rate", "dup_line_rate", "repeat_word_rate", "upper_rate", "word_length", "mark_rate",
              "distinct_rate"]
#: Split by the forest. Repetition is left to the base rule: shared boilerplate makes good documents repeat too.
FOREST = ["symbol_rate", "upper_rate", "word_length", "mark_rate"]
TASK_ROWS = 20_000  # labelled rows per task while the forest grows
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          + ", ".join(f"{s} double" for s in STATISTICS))


def _repeats(window_hashes: np.ndarray, width: int) -> int:
    """Words inside windows whose content is found twice or more."""
    ranked = np.sort(window_hashes)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return 0
    edge = np.zeros(len(window_hashes) + width, np.int64)
    hit = np.flatnonzero(np.isin(window_hashes, twice))
    np.add.at(edge, hit, 1)
    np.add.at(edge, hit + width, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``SCHEMA`` for the rows of one slice."""
    starts, ends, rows = T.word_spans(data, offsets)
    sums = T.byte_sums(data)
    words = T.range_hash(sums, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    windows = T.shingle_hashes(words, 5)
    n_words = np.diff(rows)
    n = len(n_words)
    char = (data & 0xC0) != 0x80
    letters = char & ~T.SPACE[data]
    chars = T.per_row(letters, offsets)
    symbols = T.per_row(SYMBOLS[data], offsets)
    upper = T.per_row(UPPER[data], offsets)
    marks = T.per_row(letters & (data < 128) & ~UPPER[T.LOWER[data] - 32] & ((data < 48) | (data > 57)), offsets)
    # Lines with a word: a line break starts a line, and so does a row.
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    first[1:] |= data == 10
    line_starts = np.flatnonzero(first[:-1])
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.concatenate([line_starts[1:], [len(data)]]) if len(line_starts) else line_starts
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_hash = np.zeros(0, np.uint64)
    if len(line_starts):  # a line's own break, its last byte, is not part of its content
        line_hash = T.range_hash(sums, line_starts, line_ends - (data[line_ends - 1] == 10))
    line_hash, line_rows = line_hash[spoken], line_rows[spoken]
    line_at = np.searchsorted(line_rows, np.arange(n + 1))
    dup, repeat, distinct = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    for i in range(n):
        a, b = rows[i], rows[i + 1]
        lines = line_hash[line_at[i]: line_at[i + 1]]
        if len(lines) > 1:
            dup[i] = len(lines) - len(np.unique(lines))
        if b - a > 5:
            repeat[i] = _repeats(windows[a: b - 4], 5)
        if b > a:
            ranked = np.sort(words[a:b])
            # Variety relative to what a text of this length can show: distinct words over the square root of words.
            distinct[i] = (1 + np.count_nonzero(ranked[1:] != ranked[:-1])) / (b - a) ** 0.75
    some, count = np.maximum(chars, 1), np.maximum(n_words, 1)
    base = (n_words < 10) | (100 * repeat > 20 * n_words)
    return [n_words, chars, symbols, dup, repeat, base, symbols / count, dup / np.maximum(np.diff(line_at), 1),
            repeat / count, upper / some, chars / count, marks / some, distinct]


def rule_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` -> doc_id and the rule statistics of each whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            for a, b in T.slices(offsets):
                got = statistics(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), *map(pa.array, got)],
                                                 names=["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, {SCHEMA}")


Forest = tuple[np.ndarray, np.ndarray, np.ndarray]


def leaves(split: np.ndarray, value: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The node of one tree at which each row ends."""
    at = np.zeros(len(rows), np.int64)
    while (inner := np.flatnonzero(split[at] >= 0)).size:
        node = at[inner]
        at[inner] = 2 * node + 1 + (rows[inner, split[node]] >= value[node])
    return at


def node_ranges(known: DataFrame, forest: Forest, level: int) -> DataFrame:
    """Per node of a level that rows reach: its tree, its place, its good and bad rows, and each statistic's range."""
    split, value, _ = forest
    trees, first, width = len(split), 2**level - 1, 2**level

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((trees * width, 2), np.int64)
        low, high = np.full((trees * width, len(FOREST)), np.inf), np.full((trees * width, len(FOREST)), -np.inf)
        for batch in batches:
            rows = np.column_stack([batch.column(s).to_numpy() for s in FOREST])
            good = batch.column("quality").to_numpy() == 1
            for tree in range(trees if len(rows) else 0):
                at = leaves(split[tree], value[tree], rows) - first
                order = np.argsort(at, kind="stable")
                order = order[np.searchsorted(at[order], 0):]  # rows that ended at an earlier level are done
                if not len(order):
                    continue
                starts = np.flatnonzero(np.diff(at[order], prepend=-1))
                slot = tree * width + at[order][starts]
                counts[slot] += np.add.reduceat(np.column_stack([good, ~good])[order].astype(np.int64), starts)
                low[slot] = np.minimum(low[slot], np.minimum.reduceat(rows[order], starts))
                high[slot] = np.maximum(high[slot], np.maximum.reduceat(rows[order], starts))
        slot = np.flatnonzero(counts.any(axis=1))
        columns = [slot // width, slot % width + first, *counts[slot].T, *low[slot].T, *high[slot].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    ends = [f"{end}_{s}" for end in ("low", "high") for s in FOREST]
    names = ["tree", "node", "good", "bad", *ends]
    found = known.mapInArrow(run, ", ".join(f"{n} {'double' if n in ends else 'long'}" for n in names))
    return found.groupBy("tree", "node").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *[
        (F.min if n.startswith("low") else F.max)(n).alias(n) for n in ends])


def fit_forest(known: DataFrame, bad_weight: float, trees: int, depth: int, seed: int) -> Forest:
    """Isolation trees over every row of ``known``: split statistic (-1: leaf), split value and path length by tree and node.

    The children of node i are 2 i + 1 and 2 i + 2. All trees grow by one level at a time: Spark finds what each node
    holds, and the split is drawn between the ends of a statistic there. So only the nodes reach the driver.
    """
    random = np.random.default_rng(seed)
    shape = (trees, 2 ** (depth + 1) - 1)
    split, value, length = forest = np.full(shape, -1, np.int8), np.zeros(shape), np.zeros(shape)
    for level in range(depth + 1):
        nodes = np.array(sorted(map(tuple, node_ranges(known, forest, level).collect())), float)
        if not len(nodes):
            break
        tree, node = nodes[:, 0].astype(int), nodes[:, 1].astype(int)
        rows = nodes[:, 2] + bad_weight * nodes[:, 3]
        low, high = nodes[:, 4:4 + len(FOREST)], nodes[:, 4 + len(FOREST):]
        more = np.maximum(rows, 2)  # mean further path of the rows that a leaf still holds
        length[tree, node] = level + np.where(rows < 2, 0.0, 2 * (np.log(more - 1) + 0.5772156649) - 2 * (more - 1) / more)
        if level < depth:
            chosen = np.argmax(np.where(high > low, random.random(low.shape), -1.0), axis=1)
            at = np.arange(len(nodes)), chosen
            inner = (high[at] > low[at]) & (rows > 1)
            split[tree[inner], node[inner]] = chosen[inner]
            value[tree, node] = high[at] - random.random(len(nodes)) * (high[at] - low[at])  # above the low end
    return forest


def path_lengths(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row over the trees: short means easily set apart."""
    total = np.zeros(len(rows))
    for split, value, length in zip(*forest):
        total += length[leaves(split, value, rows)]
    return total / max(len(forest[0]), 1)


def threshold(lengths: DataFrame, max_good_rejected: float) -> float:
    """Reject below this ``path_length``: the best balance of good kept and bad rejected (``quality``) within the limit."""
    good = (F.col("quality") == 1).cast("long")
    counts = lengths.groupBy("path_length").agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad"))
    all_good, all_bad = counts.agg(F.sum("good"), F.sum("bad")).first()
    if not all_good or not all_bad:
        return 0.0
    below = totals_before(counts, "path_length", ["good", "bad"])
    lost, found = F.col("good") / all_good, F.col("bad") / all_bad
    return below.where(lost <= max_good_rejected).orderBy((found - lost).desc(), "path_length").first()["path_length"]


def isolation_verdicts(docs: DataFrame, labels: DataFrame, trees: int = 100, depth: int = 8, bad_share: float = 0.01,
                       max_good_rejected: float = 0.005, seed: int = 7) -> DataFrame:
    """``docs(doc_id, text)``, ``labels(doc_id, quality)`` -> statistics, path_length and kept for every document.

    Every labelled row that passes the base rule fits the forest and calibrates the threshold. In the forest the
    bad rows together weigh at most ``bad_share`` of the good ones, so that bad documents are rare there and stand apart.
    Without labels of both kinds the forest rejects nothing beyond the base rule.
    """
    stats = materialize(rule_statistics(docs))
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = materialize(stats.where("not base_failed").join(marked, "doc_id").select("quality", *FOREST))
    good, rows = known.agg(F.count_if(F.col("quality") == 1), F.count(F.lit(1))).first()
    # Each task reports on all nodes, so tasks get enough rows to be worth that.
    known = known.coalesce(rows // TASK_ROWS + 1)
    weight = min(1.0, bad_share * good / max(rows - good, 1))
    forest = fit_forest(known, weight, trees if good else 0, depth, seed)

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(s).to_numpy() for s in FOREST])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path_lengths(forest, rows))],
                                             names=[*batch.schema.names, "path_length"])

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(lengths, ", ".join(f"{n} {t}" for n, t in [*rows.dtypes, ("path_length", "double")]))

    cut = threshold(scored(known), max_good_rejected)
    return scored(stats).withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= cut))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the isolation forest's verdict for every document."""
    out = isolation_verdicts(T.read_table(spark, tables_dir, "documents"), T.read_table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "path_length", *STATISTICS)
