"""Whitening against numpy's own eigensolver and exact whole-number arithmetic."""

import math

import numpy as np
import pytest

from feedspark.llm import whitening as W


@pytest.mark.parametrize("case", ["random", "repeated", "diagonal", "low rank", "blocks", "one", "two", "constant"])
def test_solver(case):
    random = np.random.default_rng(3)
    a = random.standard_normal((40, 40))
    matrix = {"random": a @ a.T, "diagonal": np.diag(np.arange(40.0)), "low rank": a[:, :5] @ a[:, :5].T, "one": a[:1, :1] ** 2,
              "two": a[:2] @ a[:2].T, "constant": np.eye(20) * 3, "blocks": np.kron(np.eye(8), a[:5] @ a[:5].T),
              "repeated": (q := np.linalg.qr(a)[0]) @ np.diag([9.0] * 6 + [4.0] * 10 + [1e-3] * 24) @ q.T}[case]
    k = min(len(matrix), 12)
    values, vectors = W.leading_components(matrix, k)
    size = np.abs(matrix).max()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * size * len(matrix))
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-12
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-11 * size * len(matrix)


def test_whitened_vectors(spark):
    random = np.random.default_rng(4)
    good = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) + 3).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(good)] + [(5, good[5].tolist(), 0)]  # a repeated row
    odd = [(900, None, 0), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (902, [math.nan] * 6, 0), (903, [math.inf] * 6, 0), (904, [], 0), (905, [1.0], 0), (None, good[7].tolist(), 0)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened int").repartition(4)
    found, model = W.whitened(docs, components=4)
    found = found.collect()
    x = np.floor(64 * np.array([r[1] for r in rows] + [odd[-1][1]], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert model.n == n == len(found) and (model.sums == sums).all()
    want = dict(zip([r[0] for r in rows] + [None], ((n * x - sums) ** 2).sum(1).tolist()))
    assert all(r["deviation"] == want[r["vec_id"]] for r in found)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors.T[::-1][:4]
    got = {r["vec_id"]: r["whitened"] for r in found}
    plain = centred @ vectors.T / np.sqrt(values)
    signs = np.sign(plain[0] * got[0])
    assert all(np.allclose(got[r[0]], p * signs, atol=1e-9) for r, p in zip(rows, plain))
    assert np.isclose(model.trace, centred.var(0).sum())
    assert W.identity_error(spark.createDataFrame([(r["whitened"],) for r in found], "whitened array<double>")) < 1e-9


def test_nothing_to_learn(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found, model = W.whitened(spark.createDataFrame(rows, schema))
        assert model is None and found.count() == 0
    found, model = W.whitened(spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [2.0, 2.0, 0.0])], schema))
    assert len(model.values) == 1 and sorted(round(r["whitened"][0] ** 2, 9) for r in found.collect()) == [1, 1]


def test_embeddings(spark, sf001):
    rows = W.embedding_components(spark, sf001)
    found = rows.collect()
    assert len(found) == 32 * spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert {r["component"] for r in found} == set(range(1, 33)) and found[0]["identity_error"] < 1e-6
