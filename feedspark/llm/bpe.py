"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last few bytes cuts texts wherever its value hits, about every ``CUT_EVERY`` bytes, so
equal passages are cut alike in every document. A task encodes each distinct chunk once, however many of its
documents share it, and keeps the ids in a table of bounded size until it ends. A cut that falls inside a word
would change its tokens; such joins are repaired by encoding the broken word anew, whole, so that the result is
exactly what encoding the whole text gives. Words between white space are the unit of repair: the tokenizer's
normalizer and split pattern never look across white space. For the same reason a new chunk is encoded word by
word, from a second table of the words that the task has met.

The ids of texts are put together with array operations: their chunks index the table of
distinct chunks. Nothing is shuffled, and a task holds one slice of texts at a time.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import text as T

CUT_WINDOW = 8  # bytes that the rolling hash sees, a power of two
CUT_EVERY = 128  # mean bytes between cuts
AT_ONCE = 2_000  # words in one call of the tokenizer, which needs hundreds of bytes for each


def load(path: str) -> tuple:
    """The tokenizer of a vocabulary file, without truncation or padding, and its token texts.

    Fails for a vocabulary whose tokens depend on the white space around a word, or with a decoder of its own.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = "one, two\n three"
    ids, apart = ([i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids] for texts in ([probe], probe.split()))
    if ids != apart or tokenizer.decode(ids, skip_special_tokens=False) != " ".join(map(tokenizer.id_to_token, ids)):
        raise ValueError(f"{path}: only vocabularies that encode each word by itself and have no decoder are supported")
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return tokenizer, pa.array([(tokenizer.id_to_token(i) or "").encode() for i in range(size)], pa.large_binary())


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks after repair: starts, ends, and each row's range of chunks.

    A word that holds a cut stands alone; the whole words between two cuts stay together.
    """
    starts, ends, rows = T.word_spans(data, offsets)
    if not len(starts):
        return starts, ends, rows
    rolling, seen, base = data.astype(np.uint32), 1, 0x9E3779B1
    while seen < CUT_WINDOW:  # twice as many bytes each time
        rolling[seen:] = rolling[seen:] + rolling[:-seen] * np.uint32(base)
        seen, base = 2 * seen, base * base % (1 << 32)
    hits = np.zeros(len(data) + 1, np.int64)
    np.cumsum(rolling * np.uint32(0x85EBCA6B) < (1 << 32) // CUT_EVERY, out=hits[1:])
    broken = hits[ends] > hits[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = broken[1:] | broken[:-1]
    opens[rows[:-1][rows[:-1] < len(starts)]] = True
    first = np.flatnonzero(opens)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1], np.searchsorted(first, rows)


def _expand(lengths: np.ndarray, begins: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Indices of the ranges [begin, begin + length) of the chosen items, one after another."""
    size = lengths[which]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[which] - (ends - size), size)


class Pieces:
    """The ids of encoded pieces of text by their hash; emptied when there are more than ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.encoded = 0  # pieces encoded so far
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes
        self.begins = np.zeros(0, np.int64)  # of each one's ids
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, hashes: np.ndarray, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids one after another, and where each piece's begin (and the last one's end).

        ``encode`` takes the positions of pieces that are new, each once, and gives their numbers of ids and all ids.
        """
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.capacity:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            lengths, flat = encode(first[new])
            self.encoded += len(lengths)
            to = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, to, distinct[new])
            self.begins = np.insert(self.begins, to, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, to, lengths)
            self.ids = np.concatenate([self.ids, flat])
        chosen = np.searchsorted(self.known, distinct)[which]
        return self.ids[_expand(self.lengths, self.begins, chosen)], np.append(0, np.cumsum(self.lengths[chosen]))


class Encoder:
    """Encodes slices of texts, each distinct chunk once and each distinct word once."""

    def __init__(self, path: str, chunks: int = 100_000, words: int = 1_000_000):
        self.tokenizer, self.tokens = load(path)
        self.chunks, self.words = Pieces(chunks), Pieces(words)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark = special[-1] if special else (None, None)

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number of ids, and all ids: one call, with a special token after each word."""
        mark, mark_id = self.mark
        if mark is None or any(mark in t for t in texts):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.fromiter(map(len, found), np.int64, len(found)), np.array([i for ids in found for i in ids], np.uint32)
        ids = np.array(self.tokenizer.encode(f" {mark} ".join([*texts, ""]), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(ids == mark_id)
        return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's number of ids, and all ids."""
        starts, ends, rows = T.word_spans(data, offsets)
        raw = data.tobytes()

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            parts = [self._encode_apart(texts[k: k + AT_ONCE]) for k in range(0, len(texts), AT_ONCE)]
            return np.concatenate([n for n, _ in parts]), np.concatenate([ids for _, ids in parts])

        ids, begins = self.words.ids_of(T.word_hashes(data, starts, ends), encode)
        return np.diff(begins[rows]), ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after another, and each row's range of them."""
        starts, ends, rows = chunk_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._encode_words(data[_expand(ends - starts, starts, new)], np.append(0, np.cumsum((ends - starts)[new])))

        ids, begins = self.chunks.ids_of(T.range_hash(T.byte_sums(data), starts, ends), encode)
        return ids, begins[rows]

    def decode(self, ids: np.ndarray) -> bytes:
        """The token texts joined by one space, as a vocabulary without a decoder gives."""
        if not len(ids):
            return b""
        _, ends, data = self.tokens.buffers()
        ends, data = np.frombuffer(ends, np.int64), np.frombuffer(data, np.uint8)
        lengths = np.diff(ends)[ids]
        to = np.cumsum(lengths + 1)
        out = np.full(to[-1], 32, np.uint8)
        keep = np.ones(to[-1], bool)
        keep[to - 1] = False
        out[keep] = data[_expand(np.diff(ends), ends[:-1], ids)]
        return out[:-1].tobytes()


def encoded(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` -> doc_id, n_tokens, ids and decoded text; or, with ``digests``, the SHA-256 of both.

    ``vocabulary`` is a tokenizers file that every executor can read. A null text counts as empty:
    no ids and an empty decoded text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(vocabulary)
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            for a, b in T.slices(offsets):
                ids, rows = own.encode(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                parts = [ids[x:y] for x, y in zip(rows[:-1], rows[1:])]
                texts = [own.decode(p) for p in parts]
                if digests:
                    out = [pa.array([hashlib.sha256(p.astype("<u4").tobytes()).hexdigest() for p in parts]),
                           pa.array([hashlib.sha256(t).hexdigest() for t in texts])]
                else:
                    out = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids.astype(np.int32))),
                           pa.array([t.decode("utf-8", "replace") for t in texts])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(np.diff(rows)), *out],
                                                 names=names)

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = ("string", "string") if digests else ("array<int>", "string")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}")


def word_vocabulary() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    return encoded(T.read_table(spark, tables_dir, "documents"), word_vocabulary(), digests=True)
