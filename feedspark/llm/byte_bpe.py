"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A vocabulary of byte ranks encodes every match of a split pattern (a pre-token) on its own. To
cut a long text anywhere would break pre-tokens, so:

1. Long texts are dealt out as chunks that overlap, and every chunk is pre-tokenised by itself.
2. Where two neighbours find the same pre-token boundary in their overlap, they agree on all that
   follows, as the pattern never looks back. The text is stitched there: the first such boundary
   ends one piece and starts the next.
3. The pieces are encoded in parallel and their ids put together in order.

A text whose neighbours never agree (a single pre-token may be longer than the overlap) is encoded
in one piece. Texts of one chunk have nothing to stitch and are encoded where they are read.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.text import read_table
from feedspark.session import materialize

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 32_768, 1_024  # characters
LOOKAHEAD = 3  # a match that ends nearer to a chunk's end could be another one in the whole text


class Codec:
    """A rank file's encoder, and its tokens for decoding."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.names = [str(i) for i in range(len(self.tokens))]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


def boundaries(chunk: str, pattern, last: bool) -> np.ndarray:
    """Ends of the pre-tokens that a chunk finds, without those that text after the chunk could move.

    Ends after white space are left out: a piece that ended there would split its last white space differently.
    """
    limit = len(chunk) if last else len(chunk) - LOOKAHEAD
    return np.array([e for m in pattern.finditer(chunk) if (e := m.end()) <= limit and not chunk[e - 1].isspace()], np.int64)


def _chunks(size: int, overlap: int):
    """Texts -> their chunks: number, number of chunks, text of the chunk with its overlap."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(batch.column("name").to_pylist(), batch.column("text")):
                text = raw.as_py().decode("utf-8", "replace")
                count = -(-len(text) // size)
                for k in range(count):
                    yield pa.RecordBatch.from_pydict({"name": [name], "k": pa.array([k], pa.int32()), "count": pa.array([count], pa.int32()),
                                                      "chunk": [text[k * size: (k + 1) * size + overlap]]})

    return run


def _edges(size: int, overlap: int, split: str):
    """Chunks -> their boundaries, as places in the text, inside the overlaps with the chunks before and after."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pattern = regex.compile(split)
        for batch in batches:
            heads, tails = [], []
            for k, count, chunk in zip(*(batch.column(c).to_pylist() for c in ("k", "count", "chunk"))):
                ends = boundaries(chunk, pattern, k + 1 == count)
                heads.append(ends[ends <= overlap] + k * size)
                tails.append(ends[ends >= size] + k * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("k"), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                names=["name", "k", "head", "tail"])

    return run


def stitched_pieces(texts: DataFrame, split: str, size: int, overlap: int) -> DataFrame:
    """``name, text`` (distinct long texts, binary) -> name, k, piece: pieces that can be encoded apart."""
    chunks = materialize(texts.mapInArrow(_chunks(size, overlap), "name string, k int, count int, chunk string")
                         .dropDuplicates(["name", "k"]))
    edges = chunks.mapInArrow(_edges(size, overlap, split), "name string, k int, head array<long>, tail array<long>")
    order = Window.partitionBy("name").orderBy("k")  # one short row per chunk of one text
    edges = edges.select("name", "k", F.array_min(F.array_intersect(F.lag("tail").over(order), "head")).alias("start"))
    edges = edges.select("name", "k", "start", F.lead("start").over(order).alias("end"),
                         F.max((F.col("k") > 0) & F.col("start").isNull()).over(Window.partitionBy("name")).alias("apart"))
    at = F.col("k").cast("long") * size
    placed = chunks.join(edges, ["name", "k"])
    start = F.coalesce(F.col("start"), F.lit(0)) - at
    end = F.coalesce(F.col("end") - at, F.length("chunk"))
    agreed = placed.where(~F.col("apart")).select("name", "k", F.substring("chunk", (start + 1).cast("int"), (end - start).cast("int")).alias("piece"))
    whole = (placed.where("apart").groupBy("name")
             .agg(F.sort_array(F.collect_list(F.struct("k", F.substring("chunk", F.lit(1), F.lit(size)).alias("own")))).alias("all"))
             .select("name", F.lit(0).alias("k"), F.array_join(F.transform("all", lambda c: c["own"]), "").alias("piece")))
    return agreed.unionByName(whole)


def encoded(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", digests: bool = False,
            pattern: str = PATTERN, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` -> doc_id, n_tokens, ids and decoded bytes; or, with ``digests``, the SHA-256 of both.

    The digest of the ids is taken of their decimal numbers joined by commas. ``ranks_file`` is a file that every
    executor can read. A null text counts as empty: no ids, no bytes. Bytes that aren't UTF-8 are replaced as
    in any Spark text that Python reads. Repeated rows each keep a row; an empty table gives an empty result.
    """
    kinds = "n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded binary")
    names = ["n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def results(codec: Codec, all_ids: list[list[int]]) -> list[pa.Array]:
        sizes, raw = pa.array(map(len, all_ids), pa.int64()), [codec.decode(ids) for ids in all_ids]
        if not digests:
            return [sizes, pa.array(all_ids, pa.list_(pa.int32())), pa.array(raw, pa.binary())]
        texts = (",".join([codec.names[i] for i in ids]).encode() for ids in all_ids)
        return [sizes, pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in raw], pa.string())]

    def mapped(key: str, read: Callable[[Codec, pa.RecordBatch], list[list[int]]]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = Codec(ranks_file, pattern)
            for batch in batches:
                for k in range(0, len(batch), 500):  # token lists take many times the size of their texts
                    part = batch.slice(k, 500)
                    yield pa.RecordBatch.from_arrays([part.column(key), *results(codec, read(codec, part))], names=[key, *names])

        return run

    def encode_texts(codec: Codec, batch: pa.RecordBatch) -> list[list[int]]:
        return [codec.encode(raw.decode("utf-8", "replace")) for raw in batch.column("text").to_pylist()]

    def join_ids(codec: Codec, batch: pa.RecordBatch) -> list[list[int]]:
        return [np.concatenate([np.frombuffer(p["ids"], "<u4") for p in parts]).tolist() for parts in batch.column("parts").to_pylist()]

    def encode_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_file, pattern)
        for batch in batches:
            ids = [np.array(codec.encode(piece), "<u4").tobytes() for piece in batch.column("piece").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("k"), pa.array(ids, pa.binary())], names=["name", "k", "ids"])

    id_kind = dict(rows.dtypes)["doc_id"]
    short = (rows.where(F.length("text") <= size).select("doc_id", F.col("text").cast("binary").alias("text"))
             .mapInArrow(mapped("doc_id", encode_texts), f"doc_id {id_kind}, {kinds}"))
    # Long texts go by their digest, so copies are encoded once.
    long = rows.where(F.length("text") > size).withColumn("name", F.sha2(F.col("text").cast("binary"), 256))
    pieces = stitched_pieces(long.select("name", F.col("text").cast("binary").alias("text")), pattern, size, overlap)
    parts = (pieces.mapInArrow(encode_pieces, "name string, k int, ids binary").groupBy("name")
             .agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts")))
    found = parts.mapInArrow(mapped("name", join_ids), f"name string, {kinds}")
    return short.unionByName(long.select("doc_id", "name").join(found, "name").drop("name"))


def multilingual_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the byte-level ids and of the decoded bytes of every document."""
    return encoded(read_table(spark, tables_dir, "documents"), multilingual_ranks(), digests=True)
