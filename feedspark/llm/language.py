"""Language identification by Bayesian fusion of text, markup, address and host evidence.

Each row's text gets a likelihood per language from byte trigrams. Its declared language and
its address suffix add how often pages of each language carry them, and its host adds a prior:
the languages of the host's own pages, smoothed towards those of its domain, which are
smoothed towards those of all pages. All of these tables come from grouped counts over every
row, with the text alone deciding each row's language for the count.

Long texts do not drown the other evidence: the text counts as at most ``text_weight``
trigrams. A row without text is judged by the other evidence. Missing values are evidence
of their own (a page that declares nothing). The trigram model knows every language with
``min_rows`` labelled rows and is fitted on about ``train_texts`` distinct texts of each.

A text may be in none of these languages. Its fit is the mean log-likelihood of the trigrams
inside its words, each in the language that likes it best, so a mixture of known languages fits.
The labelled texts, each judged without its own counts, show what fit a language's texts have;
a text that is clearly below it has no language, whatever its markup or host say.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import text as T
from feedspark.session import materialize

GRAMS = 1 << 16
SLACK = 1.0  # a text may fit by so much less than the least typical hundredth of its language's texts
SHORT = 6.0  # and by this over the root of its trigrams: about four standard deviations of their mean
_hidden = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


@dataclass
class Model:
    languages: list[str]
    log_likelihood: np.ndarray  # of each trigram bucket in each language
    least_fit: np.ndarray  # of a text in each language


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram at each byte, in lower case; the last two bytes have none."""
    low = T.LOWER[data].astype(np.uint32)
    return ((low[:-2] * np.uint32(961) + low[1:-1] * np.uint32(31) + low[2:]) * np.uint32(40503) & np.uint32(GRAMS - 1)
            if len(low) > 2 else np.zeros(0, np.uint32))


def inside_words(data: np.ndarray) -> np.ndarray:
    """Which trigrams have letters only."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0x80)
    return letter[:-2] & letter[1:-1] & letter[2:]


def visible_text(page: str) -> str:
    """Text of a page without tags, scripts and styles."""
    return html.unescape(_hidden.sub(" ", page))


def training_texts(labelled: DataFrame, train_texts: int, min_rows: int) -> DataFrame:
    """``labelled(text, lang)`` -> lang, text: all distinct texts of a language, or about ``train_texts`` of them by hash."""
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    texts = rows.groupBy("lang", "hash").agg(F.count("*").alias("copies"))
    sizes = texts.groupBy("lang").agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_texts")).where(F.col("n_rows") >= min_rows)
    place = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), "lang").where(place * F.col("n_texts") < train_texts).select("lang", "text").distinct()


def _least_fit(sample: DataFrame, languages: list[str], counts: np.ndarray, log_likelihood: np.ndarray) -> np.ndarray:
    """The fit that a text of each language needs, from the fit of ``sample(lang, text)``."""
    totals = counts.sum(axis=0)
    unseen = 0.5 / totals.max(initial=1)  # as a share of a language's trigrams

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            fits = []
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                own, text = languages.index(lang), data[offsets[k]: offsets[k + 1]]
                every = trigrams(text)
                grams = every[inside_words(text)] if len(every) else every
                rest = totals[own] - len(every)
                if not len(grams) or rest <= 0:
                    fits.append(None)
                    continue
                without = counts[grams, own] - np.bincount(every, minlength=GRAMS)[grams]
                best = np.log((without / rest + unseen) / (1 + unseen * GRAMS))
                for other in range(len(languages)):
                    if other != own:
                        best = np.maximum(best, log_likelihood[grams, other])
                fits.append(float(best.mean() + SHORT / len(grams) ** 0.5))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(fits, pa.float64())], names=["lang", "fit"])

    rows = sample.mapInArrow(run, "lang string, fit double").groupBy("lang").agg(F.percentile_approx("fit", 0.01, 10_000).alias("fit"))
    found = {r["lang"]: r["fit"] for r in rows.collect()}
    return np.array([-np.inf if found.get(x) is None else found[x] - SLACK for x in languages])


def train(labelled: DataFrame, train_texts: int = 4_000, min_rows: int = 5) -> Model:
    """``labelled(text, lang)`` -> trigram model of the languages with at least ``min_rows`` rows; there may be none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                own = sums.setdefault(lang, np.zeros(GRAMS, np.int64))
                own += np.bincount(trigrams(data[offsets[k]: offsets[k + 1]]), minlength=GRAMS)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])],
                                             names=["lang", "gram", "n"])

    sample = materialize(training_texts(labelled, train_texts, min_rows))
    found = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toArrow()  # at most GRAMS counts a language
    languages = sorted(found.column("lang").unique().to_pylist())
    counts = np.zeros((GRAMS, len(languages)))
    which = pc.index_in(found.column("lang"), pa.array(languages, pa.string())).to_numpy()
    counts[found.column("gram").to_numpy(), which] = found.column("n").to_numpy()
    # Unseen trigrams are as unlikely in every language, so one with few texts does not attract what no language knows.
    smooth = counts + 0.5 * counts.sum(axis=0) / counts.sum(axis=0).max(initial=1)
    log_likelihood = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    return Model(languages, log_likelihood, _least_fit(sample, languages, counts, log_likelihood))


def text_evidence(rows: DataFrame, model: Model, text_weight: float, markup: bool = False) -> DataFrame:
    """``rows(..., text)`` -> the other columns, ``ll`` (a log-likelihood per language), ``fits`` (one of them) and ``n_letters``."""
    others = [c for c in rows.columns if c != "text"]
    best = model.log_likelihood.max(axis=1, initial=-np.inf)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            _, sizes = T.buffers(column)
            for a, b in T.slices(sizes):
                part = column.slice(a, b - a)
                if markup:
                    part = pa.array([visible_text(t or "") for t in part.to_pylist()], pa.large_string())
                data, offsets = T.buffers(part)
                grams = trigrams(data)
                first, last = offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])
                n = last - first
                ll = np.zeros((len(n), len(model.languages)))
                sums = np.zeros(len(data) + 1)
                for k in range(len(model.languages)):  # one at a time: memory does not grow with their number
                    np.cumsum(model.log_likelihood[:, k][grams], dtype=np.float64, out=sums[1: len(grams) + 1])
                    ll[:, k] = (sums[last] - sums[first]) * (np.minimum(n, text_weight) / np.maximum(n, 1))
                fits = np.ones(len(n), bool)
                if model.languages and len(grams):
                    inside = inside_words(data)
                    np.cumsum(np.where(inside, best[grams], 0), dtype=np.float64, out=sums[1: len(grams) + 1])
                    held = np.zeros(len(data) + 1, np.int64)
                    np.cumsum(inside, out=held[1: len(grams) + 1])
                    words = held[last] - held[first]
                    fit = (sums[last] - sums[first]) / np.maximum(words, 1) + SHORT / np.maximum(words, 1) ** 0.5
                    fits = (words == 0) | (fit >= model.least_fit[ll.argmax(axis=1)])
                letters = T.per_row(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3), offsets)
                ends = np.arange(len(n) + 1, dtype=np.int32) * len(model.languages)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in others),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(ll.ravel())), pa.array(fits), pa.array(letters)],
                    names=[*others, "ll", "fits", "n_letters"])

    kinds = dict(rows.dtypes)
    return rows.select(*others, "text").mapInArrow(
        run, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "ll array<double>", "fits boolean", "n_letters long"]))


def _counts(rows: DataFrame, keys: list[str], name: str, size: int) -> DataFrame:
    """Per key, the number of rows that the text alone gives to each language."""
    return rows.groupBy(*keys).agg(F.array(*(F.count(F.when(F.col("guess") == k, 1)) for k in range(size))).alias(name))


def _smooth(own: str, parent: Column, strength: float) -> Column:
    """Shares of ``own`` counts, as if ``strength`` further rows followed the parent's shares."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, parent, lambda n, p: (n + strength * p) / (total + strength))


def identify(rows: DataFrame, model: Model, markup: bool = False, text_weight: float = 60.0, strength: float = 5.0) -> DataFrame:
    """``rows(key, text, declared, suffix, domain, host)`` -> key, language, probability, text_language, n_letters.

    For a text in none of the known languages, all but the key and the letters are null.
    """
    size = len(model.languages)
    if not size:
        return text_evidence(rows.select("key", "text"), model, text_weight, markup).selectExpr(
            "key", "cast(null as string) language", "cast(null as double) probability", "cast(null as string) text_language", "n_letters")
    names = F.array(*(F.lit(x) for x in model.languages))
    best = lambda c: F.array_position(c, F.array_max(c)).cast("int") - 1
    seen = text_evidence(rows, model, text_weight, markup)
    seen = materialize(seen.fillna("", ["declared", "suffix", "domain", "host"]).withColumn(
        "guess", F.when(F.col("fits") & (F.col("n_letters") > 0), best(F.col("ll")))))
    everywhere = F.broadcast(_counts(seen, [], "all_n", size))  # one row
    hosts = (_counts(seen, ["domain", "host"], "host_n", size).join(_counts(seen, ["domain"], "domain_n", size), "domain")
             .crossJoin(everywhere))
    shares = _smooth("all_n", F.array_repeat(F.lit(1.0 / size), size), 1.0)
    hosts = hosts.withColumn("shares", shares).withColumn("shares", _smooth("domain_n", F.col("shares"), strength)).select(
        "domain", "host", _smooth("host_n", F.col("shares"), strength).alias("prior"))

    def given_language(column: str) -> DataFrame:
        """How often rows of each language carry a value."""
        table = _counts(seen, [column], "n", size).crossJoin(everywhere)
        return table.select(column, F.zip_with("n", "all_n", lambda n, a: (n + 0.1) / (a + 1.0)).alias(f"{column}_p"))

    fused = (seen.join(hosts, ["domain", "host"]).join(given_language("declared"), "declared")
             .join(given_language("suffix"), "suffix"))
    evidence = F.col("ll")
    for c in ("prior", "declared_p", "suffix_p"):
        evidence = F.zip_with(evidence, c, lambda a, p: a + F.log(p))
    fused = fused.withColumn("log_p", evidence)
    total = F.aggregate(F.transform("log_p", lambda x: F.exp(x - F.array_max("log_p"))), F.lit(0.0), lambda a, x: a + x)
    return fused.select("key", F.when(F.col("fits"), F.get(names, best(F.col("log_p")))).alias("language"),
                        F.when(F.col("fits"), 1 / total).alias("probability"),
                        F.get(names, F.col("guess")).alias("text_language"), "n_letters")


def page_rows(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` as evidence: declared language, address suffix, domain and host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")),
                                        r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1))
    return pages.select(F.col("page_id").alias("key"), F.col("html").alias("text"), declared.alias("declared"), host.alias("host"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
                        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"))


def document_rows(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, source)`` as evidence: the source is both domain and host, without a suffix."""
    return docs.select(F.struct(*T.row_keys()).alias("key"), "text", F.lower("lang").alias("declared"),
                       F.lit("").alias("suffix"), F.lit("").alias("domain"), F.col("source").alias("host"))


def known_language_documents(docs: DataFrame, model: Model, min_probability: float = 0.5) -> DataFrame:
    """The documents in one of the model's languages; those without letters or with no clear language go.

    A model without languages cannot judge any, so all documents with letters stay.
    """
    clear = F.col("probability") >= min_probability if model.languages else F.lit(True)
    kept = identify(document_rows(docs), model).where((F.col("n_letters") > 0) & clear)
    rows = docs.select(*T.row_keys(), F.struct("*").alias("_row"))  # the input may have an _id of its own
    return rows.join(kept.select("key.*").distinct(), ["_id", "_th"], "left_semi").select("_row.*")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with its probability."""
    model = train(T.read_table(spark, tables_dir, "documents"))
    out = identify(page_rows(T.read_table(spark, tables_dir, "pages")), model, markup=True)
    return out.withColumnRenamed("key", "page_id")
