"""Trained verdicts on held-out rows, long texts across slices, and the whole pipeline; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedspark.llm import bpe, near_dedup, quality, recompression, suffix_dedup, toxicity

PLAIN = ("the and with from people house water because there would about which their other think never school morning "
         "between again market river garden letter window summer paper village music doctor").split()
INSULTS = "blorgface snigwit dumblefrot krudbrain zortlump".split()
GERMAN = "der und nicht auch werden haus wasser weil zwischen wieder schule morgen niemals andere denken welche durch über können müssen".split()


def sentence(rnd, words, n):
    return " ".join(rnd.choices(words, k=n)).capitalize() + "."


def test_toxic_texts_are_found(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = " ".join(sentence(rnd, PLAIN, 12) for _ in range(4))
        rows.append((i, text + (f" You {rnd.choice(INSULTS)}, shut up you {rnd.choice(INSULTS)}!" if toxic else " You are welcome."), toxic))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (600, None), (601, ""), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    wrong = [i for i, _, toxic in rows[400:] if (got[i] >= 0.5) != toxic]
    assert len(wrong) <= 2 and got[600] < 0.5 and got[601] < 0.5
    assert {r.score for r in toxicity.score(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), labels).count() == 0


def test_odd_documents_are_rejected(spark):
    """Bad texts pass the base rule, but consist of capitals and signs."""
    rnd = random.Random(2)
    good = [" ".join(sentence(rnd, PLAIN, rnd.randint(8, 14)) for _ in range(5)) for _ in range(500)]
    bad = [" ".join("".join(rnd.choices("ABCXYZ#$%&|<>!", k=rnd.randint(5, 12))) for _ in range(40)) for _ in range(60)]
    texts = good + bad + ["too few words", "again and " * 40, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 500)) for i in range(560) if i % 2], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.isolation_verdicts(docs, labels).collect()}
    assert {i for i, r in got.items() if r.base_failed} == {560, 561, 562, 563}
    assert sum(got[i].kept for i in range(500)) >= 490 and sum(got[i].kept for i in range(500, 564)) <= 2
    unlabelled = quality.isolation_verdicts(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert quality.isolation_verdicts(docs.limit(0), labels).count() == 0


def test_every_label_counts(spark):
    """The threshold is the best one over all 24,000 labelled texts; they are made up, with more capitals in the bad ones."""
    rnd = random.Random(5)
    rows = []
    for i in range(24_000):
        good = int(i % 6 > 0)
        words = rnd.choices(PLAIN, k=11)
        for k in range(rnd.choice([0, 0, 0, 1, 2]) if good else rnd.choice([1, 3, 5, 8])):
            words[k] = words[k].upper()
        rows.append((i, " ".join(words), good))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.isolation_verdicts(table.select("doc_id", "text"), table.select("doc_id", "quality"), trees=20).join(
        table.select("doc_id", "quality"), "doc_id").where("not base_failed").toPandas()
    lengths, good = got.path_length.to_numpy(), got.quality.to_numpy() == 1
    assert len(got) > 23_000
    cuts = np.unique(lengths)
    lost = np.searchsorted(np.sort(lengths[good]), cuts) / good.sum()
    found = np.searchsorted(np.sort(lengths[~good]), cuts) / (~good).sum()
    best = cuts[np.argmax(np.where(lost <= 0.005, found - lost, -1))]
    assert best > cuts[0] and (got.kept.to_numpy() == (lengths >= best)).all()


@pytest.fixture(scope="module")
def long_texts():
    """Texts of 0.4 to 2.4 MB, longer together than what is worked on at once; two share a passage, two are near copies."""
    rnd = random.Random(3)
    texts = [" ".join(f"{rnd.randrange(10**9):x}" for _ in range(n)) for n in (50_000, 50_000, 60_000, 300_000)]
    passage = " ".join(f"{rnd.randrange(10**9):x}" for _ in range(60))
    near = texts[2].split(" ")
    near[30_000] = "changed"
    return [texts[0] + " " + passage, texts[1] + " " + passage + " end", texts[2], texts[3], "short", " ".join(near)], passage


def test_very_long_texts(spark, long_texts):
    texts, passage = long_texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_words for r in quality.rule_statistics(docs).collect()} == {i: len(t.split(" ")) for i, t in enumerate(texts)}
    assert {r._id: r.component_id for r in near_dedup.near_duplicates(docs, 3, 85).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 2}
    kept = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.without_repeats(docs).collect()}
    assert kept[0] == texts[0][: -len(passage) - 1] and kept[1] == texts[1].replace(" " + passage, "") and kept[3] == texts[3]
    assert len(kept[2]) < 20 and "changed" in kept[5]
    kept = {r.doc_id: bytes(r.kept).decode() for r in recompression.without_earlier_passages(docs).collect()}
    assert kept == {0: texts[0], 1: texts[1].replace(passage + " ", ""), 2: texts[2], 3: texts[3], 4: "short", 5: "changed"}
    plain = Tokenizer.from_file(bpe.word_vocabulary())
    for r in bpe.encoded(docs, bpe.word_vocabulary()).collect():
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_pipeline(spark, tmp_out):
    """Each stage takes what it is there for, and the rest comes through."""
    rnd = random.Random(4)
    words = {"en": PLAIN, "de": GERMAN}
    rows = [" ".join(sentence(rnd, words[lang], 15) for _ in range(6)) for lang in ("en", "de") for _ in range(30)]
    passage = " ".join(sentence(rnd, PLAIN, 15) for _ in range(4))
    item = sentence(rnd, PLAIN, 30)
    rows += [rows[0], rows[1] + " More.", rows[2] + " " + item + " " + rows[3][:40],
             sentence(rnd, PLAIN, 40) + " " + passage + " one", sentence(rnd, PLAIN, 40) + " " + passage + " two", "12345 67890", None]
    langs = ["en"] * 30 + ["de"] * 30 + ["en"] * 7
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(zip(rows, langs))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_out, "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, tmp_out).collect()}
    gone = set(range(67)) - set(out)
    assert gone >= {62, 65, 66} and len({0, 60} & gone) == 1 and len({1, 61} & gone) == 1 and len(gone) == 5
    assert passage[50:150] not in out[63].decoded + out[64].decoded and all(r.n_tokens == len(r.ids) for r in out.values())
    assert out[20].ids == Tokenizer.from_file(bpe.word_vocabulary()).encode(rows[20], add_special_tokens=False).ids
