"""Training-data operators against brute force and exact round trips; all texts are made up for the test."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedspark.llm import bpe, chat, decontaminate, language, near_dedup, quality, recompression, repeats, sharding, suffix_dedup
from feedspark.llm import text as T

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, runs, white space, null and empty texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rnd.choices(words, k=70))
    base = [rnd.choices(words, k=rnd.randint(20, 200)) for _ in range(25)]
    out = [" ".join(w) for w in base] + [" ".join(base[0])] * 2
    out += [" ".join(w[:5]) + " " + passage + "\n" + " ".join(w[5:]) for w in base[:6]]
    for w in base[:5]:
        near = list(w)
        near[len(near) // 2] = "changed"
        out.append(" ".join(near))
    return [*out, None, "", " \n\t ", "one", "a " * 60, "b a " * 40 + "a " * 30, "a " * 45 + "end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long").repartition(3)


def test_repeated_strings(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in raw:
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.without_repeats(docs).collect()}
    for i, t in enumerate(raw):
        gone = {p for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for p in range(k, k + 200)}
        assert got[i] == bytes(b for p, b in enumerate(t) if p not in gone), i


def test_regions_with_one_name_in_common_stay(spark):
    """Made-up regions of two documents whose first names are equal by chance: only the equal second name shows a copy."""
    rows = [(5, 5, 9, proof, i, 0, 0, 300, 20, False, False) for i, proof in ((1, 70), (2, 71), (3, 70))]
    spans = repeats.matches(spark.createDataFrame(rows, repeats.REGION_SCHEMA), False).collect()
    assert {r._id for r in spans if not r.open} == {1, 3} and 2 in {r._id for r in spans if r.open}


def test_common_anchors_are_compared_in_parts(spark, docs, texts):
    """The parts find what the whole finds; of made-up texts that share one short line, hardly any meet."""
    rows = docs.select(*T.row_keys(), "text")

    def covered(spans):
        return {(r._id, p) for r in spans.collect() for p in range(r.start, r.end)}

    assert covered(suffix_dedup.repeated_spans(rows, common_from=2)) == covered(suffix_dedup.repeated_spans(rows, common_from=10**9)) != set()
    rnd = random.Random(9)
    line = "".join(rnd.choices("abcdefgh ", k=80))
    own = lambda: "".join(rnd.choices("abcdefgh ", k=300))
    shared = spark.createDataFrame([(i, i, own() + line + own()) for i in range(200)], "_id long, _th long, text string")
    found = repeats.matches(repeats.regions(shared, suffix_dedup.anchor_regions(200), False), False)
    assert found.where("open").groupBy("key").count().agg(F.max("count")).first()[0] > 100
    sizes = suffix_dedup.surroundings(shared, found, 200, 50).groupBy("key").count()
    assert sizes.agg(F.max("count")).first()[0] < 50


def test_earlier_passages(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: bytes(r.kept).decode() for r in recompression.without_earlier_passages(docs).collect()}
    for i, w in enumerate(words):
        gone = {p for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for p in range(k, k + 13)}
        assert got[i] == " ".join(x for p, x in enumerate(w) if p not in gone), i


@pytest.mark.parametrize("remove", [suffix_dedup.without_repeats, recompression.without_earlier_passages])
def test_texts_are_shuffled_once(docs, remove):
    """Comparing passages and cutting them out read the same shuffled texts."""
    out = remove(docs)
    out.collect()
    assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spans", [suffix_dedup.repeated_spans, recompression.earlier_spans])
def test_shuffled_regions_do_not_stay_on_disk(spark, docs, spans):
    """Once regions are compared, their shuffle files are gone, before texts are shuffled."""
    files = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString(" ")))
    before = files()
    found = spans(docs.select(*T.row_keys(), "text"))
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before and found.count()


def components_by_hand(texts, shingle, percent):
    """{row: (set size, least row of its component)} from all pairs of sets."""
    words = [WORD.findall((t or "").lower()) for t in texts]
    sets = [{tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set() for w in words]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, shingle, percent):
    got = {r._id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, shingle, percent).collect()}
    assert got == components_by_hand(texts, shingle, percent)


def test_near_duplicates_far_from_central_members(spark):
    """Made-up families that drift from their first text, so that most links are not to a central member,
    and short texts that differ in one shingle of five."""
    rnd = random.Random(11)
    texts = []
    for _ in range(3):
        text = [f"w{rnd.randrange(10**6)}" for _ in range(150)]
        for _ in range(40):
            text = list(text)
            for _ in range(rnd.choice([1, 2, 4, 7])):
                text[rnd.randrange(len(text))] = f"w{rnd.randrange(10**6)}"
            texts.append(" ".join(text))
    for _ in range(20):
        short = [f"w{rnd.randrange(10**6)}" for _ in range(9)]
        texts += [" ".join(short), " ".join(short[:8])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r._id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, 5, 80).collect()}
    assert got == components_by_hand(texts, 5, 80)


def test_near_duplicates_without_own_ids(spark):
    """Made-up texts that have no id or share one: each different text stays, each near copy goes."""
    rnd = random.Random(3)
    texts = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(60)) for _ in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[4]),
            (None, texts[5] + " end"), (9, texts[5]), (None, texts[6] + " end"), (None, texts[6]), (8, texts[7]), (7, texts[7] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in near_dedup.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([*zip([None] * 3 + [7, 7, 9, None, 7], texts)], key=str)
    marked = near_dedup.near_duplicates(docs).collect()
    assert len(marked) == len(rows) and {r.component_id for r in marked if r._id == 8} == {7}
    assert [r.kept for r in marked if r._id == 8] == [False] and sum(r.kept for r in marked if r._id is None) == 4


def test_bpe_equals_whole_text_encoding(docs, texts):
    tokenizer, _ = bpe.load(bpe.word_vocabulary())
    for r in bpe.encoded(docs, bpe.word_vocabulary()).collect():
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_shared_passages_are_encoded_once(texts):
    """A made-up passage in many texts: its chunks are new only the first time, wherever it stands."""
    rnd = random.Random(6)
    text = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(n))
    passage = text(2_000)
    encoder = bpe.Encoder(bpe.word_vocabulary())
    added = []
    for before in ("", text(7) + " ", text(30) + "\n"):
        raw = (before + passage).encode()
        known = encoder.chunks.encoded
        ids, _ = encoder.encode(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        assert ids.tolist() == encoder.tokenizer.encode(raw.decode(), add_special_tokens=False).ids
        added.append(encoder.chunks.encoded - known)
    assert added[0] > 50 and max(added[1:]) < 12


def test_memory_does_not_follow_the_batch():
    """Made-up texts of 4 MB in one batch: encoding them takes a few arrays of one slice at a time."""
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(5_000)]
    rows = [" ".join(rnd.choices(words, k=300)).encode() for _ in range(2_000)]
    data, offsets = np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])
    encoder = bpe.Encoder(bpe.word_vocabulary())
    encoder.encode(data[: offsets[1]], offsets[:2])
    tracemalloc.start()
    try:
        for a, b in T.slices(offsets):
            ids, ends = encoder.encode(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
            last = encoder.tokenizer.encode(rows[b - 1].decode(), add_special_tokens=False).ids
            assert ids[ends[-2]: ends[-1]].tolist() == last
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25e6


def test_unsuitable_vocabularies_are_refused(tmp_path):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "bytes.json"))
    with pytest.raises(ValueError, match="by itself"):
        bpe.load(str(tmp_path / "bytes.json"))


def test_shards_keep_groups_and_balance(docs, texts):
    rows = sharding.balanced_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    assert len({(r.group, r.shard) for r in rows}) == len({r.group for r in rows})
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < max(r["size"] for r in rows)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_partial_partitions_are_joined_in_rounds(spark, monkeypatch):
    """Many made-up partial partitions of two parts, joined a few at a time: all parts are placed, and shards are even."""
    rnd = random.Random(4)
    rows = [(b, p, rnd.randrange(1, 1_000)) for b in range(300) for p in range(2)]
    monkeypatch.setattr(sharding, "LAST", 5)
    monkeypatch.setattr(sharding, "TOGETHER", 8)
    placed = sharding.place_parts(spark.createDataFrame(rows, "block long, part int, bytes long"), 2).collect()
    shard = {(r.block, r.part): r.shard for r in placed}
    assert len(placed) == len(rows) and all(shard[b, 0] != shard[b, 1] for b in range(300))
    sizes = [sum(n for b, p, n in rows if shard[b, p] == s) for s in range(2)]
    assert abs(sizes[0] - sizes[1]) < 100


def test_sample_of_the_least_hashes(spark):
    rows = spark.range(40_000).withColumnRenamed("id", "doc_id")
    want = rows.orderBy(F.xxhash64("doc_id", F.lit(3))).limit(500)
    assert {r[0] for r in T.least_hashed(rows.repartition(7), 500, 3).collect()} == {r[0] for r in want.collect()}
    assert T.least_hashed(rows.limit(0), 500, 3).count() == 0


def test_leaks_are_found_in_place(spark, docs, texts):
    items = [(1, texts[3][:150].rsplit(" ", 1)[0]), (2, "nothing of this kind is in any of the documents at all"), (3, None), (4, "")]
    got = decontaminate.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} >= {(3, 1)} and all(r.item_id == 1 for r in got)


def test_long_items_without_their_opening(spark):
    """Made-up items of 700 and 1,000 words, leaked without or with another opening."""
    rnd = random.Random(8)
    items = [[f"w{rnd.randrange(10**6)}" for _ in range(n)] for n in (700, 1_000)]
    other = [f"w{rnd.randrange(10**6)}" for _ in range(300)]
    rows = [(1, items[0][60:] + other), (2, other + items[1][90:]), (3, other[:80] + items[1][80:] + other), (4, other * 4)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()} == {(1, 0), (2, 1), (3, 1)}


def test_chats_keep_maximal_conversations(spark):
    turns = ["hello", "hi", "how?", "so"]
    rows = [(c, k, "user", turns[k]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost"), (6, 0, None, None)]
    got = {r.conv_id: r for r in chat.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 5, 6} and got[2].copies == 2 and got[5].n_turns == 1
    assert got[2].chat == "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in turns)


def test_rule_statistics(docs, texts):
    for r in quality.rule_statistics(docs).collect():
        words, lines = WORD.findall(texts[r.doc_id] or ""), [x for x in (texts[r.doc_id] or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 5)}
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(twice))


def test_language_evidence(spark):
    rows = [(i, t, lang, "h") for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "en", None), (91, "", None, "h")], "doc_id long, text string, lang string, source string")
    model = language.train(docs)
    got = {r.key._id: r for r in language.identify(language.document_rows(docs), model).collect()}
    assert len(got) == 42 and all(got[i].language == lang for i, _, lang, _ in rows)
    assert {r.doc_id for r in language.known_language_documents(docs, model).collect()} == set(range(40))


def made_up_texts(words, n, seed):
    rnd = random.Random(seed)
    return [" ".join(rnd.choices(words.split(), k=40)) for _ in range(n)]


ENGLISH = "the and with from people house water because there would about which their other think never school morning between again"
GERMAN = "der und nicht auch werden haus wasser weil zwischen wieder schule morgen niemals andere denken welche durch über können müssen"
DANISH = "og ikke også blive hus vand fordi mellem igen skole morgen aldrig andre tænke hvilken gennem kunne skulle være efter"


def test_rare_languages_are_known(spark):
    """Made-up texts: a language with few of many rows, next to a large group of copies."""
    rows = [(t, "en") for t in made_up_texts(ENGLISH, 300, 1)] + [(made_up_texts(ENGLISH, 1, 2)[0], "en")] * 3000
    rows += [(t, "da") for t in made_up_texts(DANISH, 6, 3)] + [("alone", "xx")]
    docs = spark.createDataFrame([(i, *r, "h") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    model = language.train(docs, train_texts=100)
    assert model.languages == ["da", "en"]
    sizes = {r.lang: r["count"] for r in language.training_texts(docs, 100, 5).groupBy("lang").count().collect()}
    assert sizes["da"] == 6 and 50 < sizes["en"] < 150
    got = language.identify(language.document_rows(docs), model).where("language = 'da'").collect()
    assert {r.key._id for r in got} >= set(range(3300, 3306))


def test_texts_in_other_languages(spark):
    """Made-up texts in two known languages and in a mixture of them stay; sentences in others and random letters go."""
    rnd = random.Random(4)
    known = [(t, "en") for t in made_up_texts(ENGLISH, 60, 5)] + [(t, "de") for t in made_up_texts(GERMAN, 60, 6)]
    known.append((" ".join(a + " " + b for a, b in zip(ENGLISH.split(), GERMAN.split())), "en"))
    other = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
             "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
             "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=200))]
    rows = [(i, t, lang, "h") for i, (t, lang) in enumerate([*known, *((t, None) for t in other)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = language.known_language_documents(docs, language.train(docs))
    assert {r.doc_id for r in kept.collect()} == set(range(len(known)))


def test_declared_language_after_a_long_comment(spark):
    page = "<!-- " + "note " * 2_000 + '--><html lang="de"><body>ja</body></html>'
    assert language.page_rows(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")).first().declared == "de"


def test_no_labelled_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "h"), (2, "12", None, "h")], "doc_id long, text string, lang string, source string")
    for rows, kept in ((docs, [1]), (docs.where("doc_id > 2"), [])):
        model = language.train(rows)
        assert model.languages == [] and [r.doc_id for r in language.known_language_documents(rows, model).collect()] == kept
        assert all(r.language is None for r in language.identify(language.document_rows(rows), model).collect())


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    for run in (suffix_dedup.without_repeats, recompression.without_earlier_passages, near_dedup.near_duplicates,
                sharding.balanced_shards, quality.rule_statistics):
        assert run(none).count() == 0


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_near_duplicates_in_a_large_family(spark, shingle, percent):
    """A made-up family of texts that are 60 to 95 % alike, edited by words that are changed, dropped, added or taken from
    a few common edits: many are linked to others, but not to the text they come from."""
    rnd = random.Random(shingle)
    base = [f"w{rnd.randrange(10**6)}" for _ in range(120)]
    common = [(rnd.randrange(110), rnd.choice(["cut", "set", "add"]), f"c{k}") for k in range(12)]
    texts = []
    for _ in range(500):
        text, edits = list(base), rnd.sample(common, rnd.randrange(5))
        edits += [(rnd.randrange(110), rnd.choice(["cut", "set", "add"]), f"w{rnd.randrange(10**6)}") for _ in range(rnd.randrange(5))]
        for at, kind, word in sorted(edits, reverse=True):
            text[at: at + (kind != "add")] = [] if kind == "cut" else [word]
        texts.append(" ".join(text[rnd.choice([0, 0, 0, 9]):]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r._id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, shingle, percent).collect()}
    want = components_by_hand(texts, shingle, percent)
    assert len({c for _, c in want.values()}) > 5 and got == want


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_a_passage_that_many_members_add_pairs_none_of_them(spark, shingle, percent):
    """Made-up texts that all hold half of one text and the same passage, but are otherwise their own; the last two are alike."""
    rnd = random.Random(5)
    base, passage, *own = ([f"w{rnd.randrange(10**9)}" for _ in range(n)] for n in [120, 40] + [60] * 300)
    texts = [base, *(base[:60] + passage + words for words in own)]
    texts.append([*texts[-1][:-2], "other", "end"])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "_id long, text string")
    members = spark.createDataFrame([(0, i, i) for i in range(1, len(texts))], "a long, b long, label long")
    pairs = near_dedup.crossing_pairs(members, repeats.packed(rows), shingle, percent)
    assert [tuple(r) for r in pairs.collect()] == [(300, 301)]


def test_near_duplicates_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 70, "x"), (2, "a b c d e f", 80, "y"), (3, None, 90, None)],
                                 "doc_id long, text string, _id long, label string")
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(1, "a b c d e f", 70, "x"), (3, None, 90, None)]


def test_filters_keep_clashing_columns(spark):
    """Made-up rows with columns that carry the names of the operators' own keys."""
    rows = [(i, t, "en", "h", 70 + i, "x") for i, t in enumerate(made_up_texts(ENGLISH, 12, 7))]
    docs = spark.createDataFrame([*rows, (99, None, "en", None, 1, None)],
                                 "doc_id long, text string, lang string, source string, _id long, _th string")
    known = language.known_language_documents(docs, language.train(docs))
    clean = decontaminate.clean_documents(docs, spark.createDataFrame([(1, rows[3][1])], "item_id long, text string"))
    assert known.columns == clean.columns == docs.columns
    assert sorted(map(tuple, known.collect())) == rows
    assert {r.doc_id: r._id for r in clean.collect()} == {r[0]: r[4] for r in rows if r[0] != 3} | {99: 1}
