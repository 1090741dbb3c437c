"""Removal of passages that an earlier document holds, found by recompression.

Recompression names what stands together: first every run of one symbol, then pairs of
neighbours, where a bit of each symbol's name says whether it opens or closes a pair. Names are
hashes of what they stand for, so the same run or pair has the same name in every document and
task, and no dictionary is shared. After a few rounds equal passages consist of equal high-level
symbols, except near their ends, where the words around them decide.

Every symbol knows the words that its making depended on. A window of words picks, among the
symbols decided by its own words alone, one of the highest level, so equal windows share it. The
shared symbols lead to regions with equal windows (see ``repeats``); where regions share a symbol
but are not equal as a whole, their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import repeats as R
from feedspark.llm import text as T
from feedspark.session import materialize

FAR = 1 << 40
DECIDED = 4  # a pair and the word on either side


def rounds_for(width: int) -> int:
    """Rounds after which a window of ``width`` words still decides several symbols: one for 13 words, two from 24."""
    return max(1, int(np.log2(width / 6)))


def recompress(words: np.ndarray, rows: np.ndarray, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per round, the symbols: names, and the range of words [low, high) that decided each."""
    names, row = words, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    low = np.arange(len(words))
    high = low + 1
    for level in range(rounds):
        if not len(names):
            return
        # Runs. Where one ends is known from the symbols next to it; at the end of a text nothing is.
        apart = np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1]))
        first = np.flatnonzero(apart)
        last = np.append(first[1:], len(names)) - 1
        size = last - first + 1
        run = np.where(size > 1, T.mix(names[first] + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), names[first])
        # Only the symbol right beside a run tells where it ends, not the whole run that this one may be part of.
        low, high, row = _beside(low, row, -1)[first], _beside(high, row, 1)[last], row[first]
        # Pairs: a symbol that opens one and a next one that closes it become one symbol.
        closes = (T.mix(run + np.uint64(level)) >> np.uint64(63)).astype(bool)
        joined = np.append(~closes[:-1] & closes[1:] & (row[1:] == row[:-1]), False)
        second = np.append(False, joined[:-1])
        names = run.copy()
        at = np.flatnonzero(joined)
        names[at] = T.mix(run[at] * np.uint64(0xD6E8FEB86659FD93) + run[at + 1])
        near_low, near_high = _beside(low, row, -1), _beside(high, row, 1)
        low = np.where(closes & ~second, near_low, low)
        high = np.where(~closes & ~joined, near_high, high)
        high[at] = high[at + 1]
        names, low, high, row = names[~second], low[~second], high[~second], row[~second]
        yield names, low, high


def _beside(value: np.ndarray, row: np.ndarray, step: int) -> np.ndarray:
    """Each symbol's bound widened to that of its neighbour in the same text."""
    out = np.full(len(value), -FAR if step < 0 else FAR)
    same = row[1:] == row[:-1]
    if step < 0:
        out[1:][same] = np.minimum(value[:-1], value[1:])[same]
    else:
        out[:-1][same] = np.maximum(value[:-1], value[1:])[same]
    return out


def second_sums(words: np.ndarray) -> np.ndarray:
    """Prefix sums for a second hash of word sequences, from other values of the same words."""
    return T.prefix_sums(T.mix(words ^ np.uint64(0xA0761D6478BD642F)))


def symbol_regions(width: int):
    """Finds the regions of windows of ``width`` words (see ``repeats.regions``)."""

    rounds = rounds_for(width)

    def find(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends, rows = T.word_spans(data, offsets)
        none = np.zeros(0, np.int64)
        if len(starts) < width:
            return none, none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(np.int32)
        words = T.word_hashes(data, starts, ends)
        n = len(words)
        place = np.uint64(0xFFFFFFFF)  # the low half of a rank tells where its symbol is, so of equal ones the first is least
        highest = np.uint64(np.iinfo(np.uint64).max)
        # By the number of windows that hold all the words which decided it: the least symbol at each word.
        least = np.full((width, n + 1), highest)
        for level, (names, low, high) in enumerate(recompress(words, rows, rounds)):
            fits = (high - low <= width) & (low >= 0) & (high <= n)
            rank = (T.mix(names) >> np.uint64(1)) | np.uint64((level < rounds - 1) << 63)
            np.minimum.at(least, (width - (high - low)[fits], low[fits]), (rank[fits] & ~place) | low[fits].astype(np.uint64))
        best = least[width - 1]
        for k in range(width - 2, -1, -1):
            best = np.minimum(least[k], np.minimum(best, np.append(best[1:], highest)))
        sums = T.prefix_sums(words)
        valid = np.ones(n, bool)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            valid[max(a, b - width + 1): b] = False
        window = np.flatnonzero(valid)
        chosen = best[window]
        alone = chosen == highest  # a window inside one long run stands for itself
        first = np.append(True, (np.diff(window) > 1) | (chosen[1:] != chosen[:-1]) | alone[1:])[: len(window)]
        begin, chosen, alone = window[first], chosen[first], alone[first]
        end = window[np.append(first[1:], True)[: len(window)]] + width
        at = np.where(alone, begin, (chosen & place).astype(np.int64))
        ctx = T.mix(T.range_hash(sums, begin, end) + (at - begin).astype(np.uint64))
        # At least DECIDED words decide a symbol; with them in the key, common word pairs do not bring regions together.
        key = np.where(alone, ctx, T.range_hash(sums, at, np.minimum(at + DECIDED, n)))
        proof = T.proofs(second_sums(words), begin, end)
        row = np.searchsorted(rows, begin, "right") - 1
        return row, begin - rows[row], end - rows[row], at - begin, key, ctx, proof

    return find


def earlier_spans(docs: DataFrame, width: int = 13, texts: DataFrame | None = None) -> DataFrame:
    """``docs(_id, _th, text)`` -> spans of words covered by windows that also start in a document of a lesser id.

    ``texts`` are the same documents, ``packed``, if the caller has them.
    """
    found = materialize(R.matches(R.regions(docs, symbol_regions(width), True), True), release=True)

    def cut(i: int, h: int, text: bytes, wanted: list[dict]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(text, np.uint8)
        starts, ends, _ = T.word_spans(data, np.array([0, len(data)]))
        words = T.word_hashes(data, starts, ends)
        sums = T.prefix_sums(words)
        at = np.unique(np.concatenate([np.arange(w["start"], w["end"] - width + 1) for w in wanted]))
        key = T.range_hash(sums, at, at + width).view(np.int64)
        proof = T.proofs(second_sums(words), at, at + width)
        n, no = len(at), np.zeros(len(at), bool)
        columns = [key, key, key, proof, np.full(n, i), np.full(n, h), at, at + width, np.zeros(n, np.int64), no, no]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=R.REGION)

    windows = R.open_texts(docs if texts is None else texts, found, cut, R.REGION_SCHEMA)
    return found.where("not open").union(R.matches(windows, True).where("not open")).select("_id", "_th", "start", "end")


def _keep(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    data = np.frombuffer(text, np.uint8)
    first, last, _ = T.word_spans(data, np.array([0, len(data)]))
    gone = R.covered_mask(len(first), starts, ends)
    spans = int((np.diff(np.append(0, gone.astype(np.int8))) == 1).sum())
    kept = b" ".join(text[a:b] for a, b in zip(first[~gone].tolist(), last[~gone].tolist()))
    return len(first), int(gone.sum()), spans, kept


def without_earlier_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """``docs(doc_id, text)`` -> doc_id, _th, n (words), n_removed, n_spans, kept (words joined by a space).

    A null text has no words. A row without an id counts as the first; rows with equal ids do
    not remove each other's words.
    """
    rows = docs.select("doc_id", *T.row_keys(), "text")
    texts = R.packed(rows)
    return R.without_spans(texts, earlier_spans(rows, width, texts), _keep)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages that a document of a lesser id holds."""
    out = without_earlier_passages(T.read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
