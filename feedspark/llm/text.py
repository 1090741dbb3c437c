"""Vectorised text helpers for Arrow batches: words, hashes and windows over whole texts.

A batch's strings are one byte buffer with offsets. Everything here works on that
buffer with numpy, so the cost per word is a few array operations, and on slices of
a quarter of a megabyte, so temporary arrays stay small whatever the batch size. A Python worker
keeps much of the memory that it once needed, so this also bounds what idle workers hold.

Hashes are 64-bit polynomial hashes over prefix sums modulo 2**64: equal strings have
equal hashes wherever they stand, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)  # a fixed random value per byte
_BYTE_AGAIN = np.random.default_rng(20240602).integers(1, 1 << 63, 256, dtype=np.uint64)  # others, for a second hash
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_keys(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two join keys that name a row: its id (null: the least long) and a hash of its text (short where there is an id).

    Rows that share both are copies of one row, so results joined back by these keys are
    right for repeated ids, and for rows without an id.
    """
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("_id"),
            F.when(F.col(doc_id).isNull(), F.xxhash64(F.col(text)))
            .otherwise(F.xxhash64(F.col(text)).bitwiseAND(F.lit(0xFFFFFF))).alias("_th")]


def least_hashed(rows: DataFrame, most: int, seed: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``most`` rows: those whose ids have the least hashes, whatever the partitioning.

    Rows far above the last hash that can count are left out first, so few more than ``most`` are ever sorted.
    """
    h, n = F.xxhash64(doc_id, F.lit(seed)), rows.count()
    share = (1.2 * most + 1_000) / max(n, 1)
    if share < 1:
        rows = rows.where(h < F.lit(int(share * 2**64) - 2**63))
    return rows.orderBy(h, doc_id).limit(most)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as (bytes, offsets); nulls are empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), b"" if kind == pa.large_binary() else "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each; a longer text stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_powers.get(0, ())) < n:
        size = max(n, SLICE_BYTES + 4096)
        for k, base in ((0, _BASE), (1, _INVERSE)):
            _powers[k] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]), dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` takes the hash of any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def byte_sums(data: np.ndarray, again: bool = False) -> np.ndarray:
    """Prefix sums over bytes; ``again`` gives those of a second hash."""
    return prefix_sums((_BYTE_AGAIN if again else _BYTE)[data])


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), the same for equal content anywhere."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def proofs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """32 bits of each range's second hash, from sums over second values."""
    return (range_hash(sums, starts, ends) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every row: starts, ends, and each row's range of words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]  # a word never crosses two rows
    first[joints] |= inside[1:-1][joints]
    last[joints - 1] |= inside[1:-1][joints - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hash(byte_sums(data), starts, ends) if len(starts) else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words; they may cross rows, so callers take each row's part."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - n + 1)
    return range_hash(prefix_sums(words), starts, starts + n)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or word) over each row's range."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def pack(texts: list[bytes]) -> list[bytes]:
    """Compress texts before they are shuffled."""
    codec = pa.Codec("zstd", 1)
    return [len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) if t else b"" for t in texts]


def unpack(packed: bytes | None) -> bytes:
    if not packed:
        return b""
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
