"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from feedspark.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """Root, and each leaf's (left, right) siblings."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k in range(len(leaves)):
            first = at[k] - at[k] % fanout
            run = level[first: first + fanout]
            proofs[k].append(("".join(run[: at[k] - first]), "".join(run[at[k] - first + 1:])))
            at[k] //= fanout
        level = [h(*level[k: k + fanout]) for k in range(0, len(level), fanout)]
    return level[0], proofs


def plain_manifest(rows, fields, fanout):
    leaf = lambda r: h(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in fields])
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])], fanout) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order], fanout)
    out = []
    for g, rest in zip(order, upper):
        for (_, _, own), proof in zip(sorted(groups[g]), trees[g][1]):
            out.append((own, trees[g][0], root, tuple(proof + rest)))
    return sorted(out)


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 4)  # many blocks, so that they exchange roots
    sizes = {None: 3, "": 1, "de": 37, "en": 8, "é": 5, "fr": 4}
    rows = [dict(doc_id=k * 3 if k else None, source=None if k % 4 else "ü", lang=lang, n_chars=None if k % 5 == 2 else k, text="x" * k)
            for lang, n in sizes.items() for k in range(n)]
    rows.append(dict(rows[10]))  # a repeated row
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = spark.createDataFrame([tuple(r[f] for f in fields) + (1, "y") for r in rows],
                                 "doc_id long, source string, lang string, n_chars int, text string, leaf int, root string").repartition(5)
    changed = F.col("doc_id") % 2 == 0
    received = {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    found = manifest.merkle_manifest(docs, fields, "lang", "doc_id", fanout, received).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple((p["left"], p["right"]) for p in r["proof"])) for r in found) == \
        plain_manifest(rows, fields, fanout)
    held = {r["leaf"]: r for r in found}
    for r in rows:
        own = held[h(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in fields])]
        told = r["doc_id"] is not None and r["doc_id"] % 2 == 0 and r["n_chars"] is not None
        assert own["verified"] == (not told) == (own["folded_root"] == own["root"])


def test_empty_and_single(spark):
    schema = "doc_id long, lang string, text string"
    fields = ["doc_id", "lang", "text"]
    assert manifest.merkle_manifest(spark.createDataFrame([], schema), fields, "lang", "doc_id").count() == 0
    row = manifest.merkle_manifest(spark.createDataFrame([(1, None, "a")], schema), fields, "lang", "doc_id").first()
    assert row["leaf"] == row["subroot"] == row["root"] == h("1:1", "-", "1:a") and row["proof"] == [] and row["verified"]


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    want = plain_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], 2)
    found = manifest.document_manifest(spark, sf001).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == \
        sorted((a, b, c, h(*[x + y for x, y in p])) for a, b, c, p in want)
    nulls = {r["doc_id"] for r in docs if r["n_chars"] is None}
    assert all(r["verified"] == (r["doc_id"] in nulls or zlib.crc32(str(r["doc_id"]).encode()) % 7 != 0) for r in found)
