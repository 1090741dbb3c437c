"""Byte-level BPE in overlapping chunks against encoding each whole text at once."""

import hashlib
import random

import pytest

from feedspark.llm import byte_bpe as B


@pytest.fixture(scope="module")
def codec():
    return B.Codec(B.multilingual_ranks())


def odd_texts():
    pick = random.Random(7)
    parts = ["the", " it's", "'re", "'r", "e", " ", "  ", "\n", " \n ", "\t\t", "é", "中文字", "१२", "123", "!?", "'", "''ll", " ", "😀", "x" * 30, "\r\n"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(400))) for _ in range(150)]
    return [None, "", " ", "a" * 500, " " * 500 + "b", "a\n" * 200, "don't " * 60, "'re" * 150, *texts, texts[0], texts[1]]


def test_equals_whole_texts(spark, codec):
    texts = odd_texts()
    docs = spark.createDataFrame([(k if k != 5 else None, t, 1, "n") for k, t in enumerate(texts)],
                                 "doc_id long, text string, ids int, name string").repartition(3)
    found = {r["doc_id"]: r for r in B.encoded(docs, B.multilingual_ranks(), size=40, overlap=12).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[k if k != 5 else None]
        assert row["ids"] == codec.encode(text or "") and row["n_tokens"] == len(row["ids"])
        assert bytes(row["decoded"]) == (text or "").encode()


def test_long_texts_are_stitched(spark):
    text = "some words, it's 12 o'clock  now\n" * 50
    rows = spark.createDataFrame([("a", text.encode()), ("b", b"z" * 300)], "name string, text binary")
    pieces = B.stitched_pieces(rows, B.PATTERN, 100, 30).collect()
    own = sorted((r["k"], r["piece"]) for r in pieces if r["name"] == "a")
    assert len(own) == -(-len(text) // 100) and "".join(p for _, p in own) == text
    assert [r["piece"] for r in pieces if r["name"] == "b"] == ["z" * 300]  # one pre-token longer than any overlap


def test_empty_table(spark):
    assert B.encoded(spark.createDataFrame([], "doc_id long, text string"), B.multilingual_ranks()).count() == 0


def test_documents(spark, sf001, codec):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = B.document_byte_tokens(spark, sf001).collect()
    assert len(found) == len(docs)
    for r in found:
        ids = codec.encode(docs[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest())
