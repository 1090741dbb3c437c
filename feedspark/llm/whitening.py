"""Whitening of embeddings: decorrelated components of unit variance, from an own eigensolver.

1. Spark sums the vectors, then the products of the centred vectors: one small matrix per task,
   added up by matrix row. Only the covariance matrix, whose size is the dimension squared, reaches the driver.
2. Householder reflections turn it into a tridiagonal matrix.
3. Sturm counts tell how many eigenvalues lie below a value; bisection on them finds the leading ones.
4. Inverse iteration gives their vectors. Vectors of close eigenvalues are made orthogonal to each
   other, and the reflections carry them back.
5. The components go to all tasks, which project every centred vector.

Vectors are scaled to whole numbers first, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.text import read_table

SCALE, SHIFT = 64, 1_000_000  # an entry c becomes floor(SCALE * c) + SHIFT
LARGEST = float(1 << 25)  # larger entries would leave the range in which sums are exact
CLOSE = 1e-3  # eigenvalues nearer than this part of the matrix norm form a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder's form of a symmetric matrix: diagonal, off-diagonal, and the reflections used."""
    a = np.array(matrix, float)
    n, reflections = len(a), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        v[0] += length if v[0] >= 0 else -length
        size = np.linalg.norm(v)
        if size == 0:
            reflections.append(v)
            continue
        v /= size
        reflections.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each x: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    q = diagonal[0] - x
    found = (q < 0).astype(int)
    for a, b in zip(diagonal[1:], off):
        q = a - x - b * b / np.where(np.abs(q) < tiny, -tiny, q)
        found += q < 0
    return found


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order, by bisection of all at once."""
    n = len(diagonal)
    radius = np.append(np.abs(off), 0) + np.insert(np.abs(off), 0, 0)
    low, high = np.full(k, (diagonal - radius).min()), np.full(k, (diagonal + radius).max())
    low, high = low - 1e-12 * np.abs(low) - 1e-300, high + 1e-12 * np.abs(high) + 1e-300
    rank = n - np.arange(k)  # so many eigenvalues lie below anything larger than the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        up = count_below(diagonal, off, middle) >= rank
        low, high = np.where(up, low, middle), np.where(up, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; pivots are at least ``least`` in size."""
    n = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.copy()
    for k in range(n - 1):
        below, next_main, next_upper = off[k], main[k + 1], upper[k + 1]
        if abs(below) > abs(main[k]):
            x[k], x[k + 1] = x[k + 1], x[k]
            ratio = main[k] / below
            main[k + 1], upper[k + 1] = upper[k] - ratio * next_main, -ratio * next_upper
            main[k], upper[k], second[k] = below, next_main, next_upper
        else:
            main[k] = main[k] if abs(main[k]) >= least else least
            ratio = below / main[k]
            main[k + 1] = next_main - ratio * upper[k]
        x[k + 1] -= ratio * x[k]
    main[-1] = main[-1] if abs(main[-1]) >= least else least
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= upper[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= second[k] * x[k + 2]
        x[k] /= main[k]
        if abs(x[k]) > 1e150:  # only the direction counts
            x /= abs(x[k])
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as rows."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    random, found = np.random.default_rng(5), np.zeros((k, len(matrix)))
    for j, value in enumerate(values):
        near = found[:j][np.abs(values[:j] - value) < CLOSE * norm]
        v = random.standard_normal(len(matrix))
        for _ in range(4):
            v = solve_shifted(diagonal, off, value, v, np.finfo(float).eps * norm)
            v /= np.abs(v).max()
            for _ in range(2):  # once more removes what rounding leaves
                v -= near.T @ (near @ v)
            v /= np.linalg.norm(v)
        found[j] = v
    for start in range(len(reflections) - 1, -1, -1):
        v = reflections[start]
        found[:, start + 1:] -= 2 * np.outer(found[:, start + 1:] @ v, v)
    return values, found


def _vectors(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors ``x`` and their exact sum in each dimension."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            n, sums = n + len(batch), sums + _vectors(batch).sum(0) if len(batch) else sums
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(-1, len(sums)), "s": np.append(n, sums)})

    found = rows.select("x").mapInArrow(run, "i long, s long").groupBy("i").agg(F.sum("s")).orderBy("i").collect()
    return (found[0][1], [r[1] for r in found[1:]]) if found else (0, [])


def covariance(rows: DataFrame, centred) -> np.ndarray:
    """Mean products of the centred vectors. ``centred`` turns a batch into an array of them."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                y = centred(batch)
                n, total = n + len(y), total + y.T @ y
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)),
                                              pa.array(list(total), pa.list_(pa.float64()))], names=["i", "n", "products"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}  # the matrix rows that this task adds up
        for batch in batches:
            for i, n, products in zip(batch.column("i").to_pylist(), batch.column("n").to_pylist(), _vectors(batch, "products")):
                known = sums.get(i, (0, 0))
                sums[i] = (known[0] + n, known[1] + products)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([n for n, _ in sums.values()], pa.int64()),
                                          pa.array([p for _, p in sums.values()], pa.list_(pa.float64()))],
                                         names=["i", "n", "products"])

    schema = "i long, n long, products array<double>"
    found = rows.mapInArrow(partial, schema).repartition("i").mapInArrow(add, schema).orderBy("i").collect()
    return np.array([r["products"] for r in found]) / found[0]["n"]


@dataclass
class Whitening:
    """What the vectors taught: their number, sums, covariance trace, leading variances and components."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values)[:, None]).T


def scaled(rows: DataFrame, vector: str) -> DataFrame:
    """Vectors as whole numbers ``x``; rows without a usable vector are dropped.

    Unusable are null and empty vectors, those with a null, non-finite or huge entry, and
    those whose length isn't the most frequent one (the smallest of equally frequent ones).
    """
    c = F.col(vector)
    rows = rows.where(c.isNotNull() & (F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & (F.abs(v) < LARGEST)))
    length = rows.groupBy(F.size(c).alias("d")).count().orderBy(F.desc("count"), "d").first()
    whole: Column = F.transform(c, lambda v: F.floor(v.cast("double") * SCALE).cast("long") + SHIFT)
    return rows.where(F.size(c) == (length["d"] if length else 0)).withColumn("x", whole)


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """Learn from all vectors ``x``; None if they don't vary. Directions without variance give no component."""
    n, sums = column_sums(rows)
    model = Whitening(n, np.array(sums, np.int64), 0.0, np.zeros(0), np.zeros((0, len(sums))))
    if not n:
        return None
    matrix = covariance(rows.select("x"), lambda batch: model.centred(_vectors(batch)))
    model.trace = float(np.trace(matrix))
    if not model.trace > 0:
        return None
    values, vectors = leading_components(matrix, min(components, len(sums)))
    real = values > 1e-12 * len(sums) * values[0]
    model.values, model.components = values[real], vectors[real]
    return model


def whitened(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """``rows`` -> key, deviation, whitened (one value per component), and the model learnt from them.

    ``deviation`` is the sum over dimensions of (n * x - sum of x) squared, exact; null where it
    doesn't fit a long. See ``scaled`` for the rows that are left out. Repeated rows count each time.
    Without any variance the model is None and the result empty.
    """
    rows = scaled(rows.select(F.col(key).alias(key), F.col(vector).alias("_v")), "_v").select(key, "x")
    model = fit(rows, components)
    schema = f"{key} {dict(rows.dtypes)[key]}, deviation long, whitened array<double>"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema), None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _vectors(batch)
            apart = model.n * x - model.sums
            exact = (apart * apart).sum(1)  # right whenever the result fits, as whole numbers wrap around
            fits = ((model.centred(x) * model.n) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(exact, mask=~fits),
                                              pa.array(list(model.project(x)), pa.list_(pa.float64()))],
                                             names=[key, "deviation", "whitened"])

    return rows.mapInArrow(run, schema), model


def identity_error(vectors: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity: the largest difference of an entry."""
    matrix = covariance(vectors.select("whitened"), lambda batch: _vectors(batch, "whitened"))
    return float(np.abs(matrix - np.eye(len(matrix))).max())


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each."""
    rows, model = whitened(read_table(spark, tables_dir, "embeddings"))
    parts = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [float(v / model.trace) for v in model.values] if model else [0.0]
    error = identity_error(rows) if model else None
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                        "deviation", "whitened", F.get(F.array(*map(F.lit, shares)), F.col("at")).alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
