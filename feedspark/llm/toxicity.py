"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

Features of a whole text: how dense its words are in a toxic lexicon (by word and by word
stem), how near lexicon words stand to second-person pronouns, and its rates of capitals,
punctuation and obfuscated spellings. The lexicon is learned from the labelled rows: words
and stems found in many toxic and hardly any other texts, counted by grouped aggregation.

Training splits the labelled rows in two by a hash of their id. The lexicon comes from one
half and the trees from the other, so the trees see lexicon densities as new texts show
them; the isotonic curve that turns margins into probabilities is fitted on both halves.
The lexicon holds at most 5,000 terms, those found in the most toxic texts.
The model sees at most ``label_rows`` labelled rows; every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import text as T
from feedspark.session import materialize

#: Second-person pronouns of the languages in use.
SECOND_PERSON = ["you", "your", "yours", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi",
                 "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
STEM = 5  # letters of a stem
NEAR = 5  # words between a lexicon word and a pronoun that count as near
FEATURES = ["lexicon_rate", "stem_rate", "lexicon_words", "stem_words", "near_you_rate", "you_rate", "upper_rate",
            "mark_rate", "obfuscated_rate", "log_words"]

_word = re.compile(r"[^\W_]+(?:[^\w\s]?[^\W_]+)*")
_inner = re.compile(r"[^\W_][^\w\s'’-][^\W_]|[^\W\d_]\d+[^\W\d_]")
_plain = str.maketrans("013457@$", "oieastas")


def words_of(text: str) -> list[str]:
    """Lower-case words with digits and signs inside a word read as the letters they stand for."""
    found = _word.findall(text.lower())
    return [re.sub(r"[\W_]", "", w.translate(_plain)) if _inner.search(w) else w for w in found]


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words (``w``) and stems (``s``) of each labelled text."""
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            words = set(words_of(text or ""))
            terms = ["w" + w for w in words] + list({"s" + w[:STEM] for w in words if len(w) >= STEM})
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic] * len(terms), pa.int32())],
                                             names=["term", "toxic"])


def learn_lexicon(labelled: DataFrame, min_texts: int = 4, min_share: float = 0.8, size: int = 5_000) -> list[str]:
    """The words and stems whose texts are toxic in at least ``min_share`` of cases, most frequent first."""
    counts = (labelled.select("toxic", "text").mapInArrow(_terms, "term string, toxic int")
              .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")))
    return [r["term"] for r in counts.where((F.col("bad") >= min_texts) & (F.col("bad") >= min_share * F.col("all")))
            .orderBy(F.desc("bad"), "term").limit(size).collect()]


def features(text: str, lexicon: set[str]) -> list[float]:
    """The values of ``FEATURES``; an empty text has zeros."""
    words = words_of(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    direct = [i for i, w in enumerate(words) if "w" + w in lexicon]
    stems = [i for i, w in enumerate(words) if "s" + w[:STEM] in lexicon]
    you = np.array([i for i, w in enumerate(words) if w in _you], int)
    hits = np.array(sorted({*direct, *stems}), int)
    near = 0
    if len(you) and len(hits):
        at = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - hits), np.abs(you[np.maximum(at - 1, 0)] - hits))
        near = int((gap <= NEAR).sum())
    raw = np.frombuffer(text.encode(), np.uint8)
    upper = int(((raw >= 65) & (raw <= 90)).sum())
    marks = int(((raw > 32) & (raw < 127) & ~_alnum[raw]).sum())
    return [len(direct) / n, len(stems) / n, float(min(len(direct), 20)), float(min(len(stems), 20)), near / n,
            len(you) / n, upper / chars, marks / chars, len(_inner.findall(text)) / n, float(np.log1p(len(words)))]


_you = set(SECOND_PERSON)
_alnum = np.array([chr(i).isalnum() if i < 128 else True for i in range(256)])


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs(..., text)`` -> the other columns and ``FEATURES``."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set(lexicon)
        for batch in batches:
            _, offsets = T.buffers(batch.column("text"))
            for a, b in T.slices(offsets):
                part = batch.slice(a, b - a)
                table = np.array([features(t or "", known) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *map(pa.array, table.T.copy())],
                                                 names=[*others, *FEATURES])

    kinds = dict(docs.dtypes)
    return docs.select(*others, "text").mapInArrow(
        run, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), *(f"{f} double" for f in FEATURES)]))


def score(docs: DataFrame, labels: DataFrame, label_rows: int = 20_000, trees: int = 12, depth: int = 3,
          seed: int = 11) -> DataFrame:
    """``docs(doc_id, text)``, ``labels(doc_id, toxic)`` -> doc_id, score from 0 to 1.

    Rows without a label, or with another value than 0 and 1, are not learned from. If the
    labelled rows hold one class only, every score is that class's share, 0 or 1; without any,
    it is 0.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2))
    picked = (labels.where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), half.cast("int").alias("half"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id").limit(label_rows))
    # At most label_rows ids and marks are sent to every task; the texts stay where they are.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    kinds = {(r["half"], r["toxic"]) for r in sample.select("half", "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = learn_lexicon(sample.where("half = 0"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = materialize(with_features(sample, lexicon))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, maxBins=64
                          ).fit(assemble.transform(known.where("half = 1")))
    margin = vector_to_array("rawPrediction")[1]

    def margins(rows: DataFrame) -> DataFrame:
        return model.transform(assemble.transform(rows)).withColumn("margin", margin)

    curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(
        margins(known).select("margin", F.col("toxic").cast("double").alias("toxic")))
    out = curve.transform(margins(with_features(docs.select("doc_id", "text"), lexicon)))
    return out.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fifth of the ids are held out of training."""
    docs, labels = T.read_table(spark, tables_dir, "documents"), T.read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return score(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
