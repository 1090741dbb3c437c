"""Near duplicates by bottom-k sketches of one hash function, verified on full shingle sets.

1. Every document's set of word shingles is hashed once; its k least hashes are its sketch.
   Documents with equal sets form a class, which one of them stands for.
2. Inverted lists: documents that share ``RUN`` neighbouring retained hashes meet in a list.
   Two sets at the threshold share most of their retained values, so they share such a run
   unless a gap falls into every one (a chance below 1 in 100,000), while documents that have
   only a common passage hardly ever meet.
3. Within a list every document is paired with the list's central members: those whose lists
   are the longest. In a group of copies these are the original and its closest copies. The
   pairs grow with the list, not with its square.
4. The sketch of the union of two sets, taken from their sketches, estimates their similarity;
   pairs far below the threshold go. The others are verified on the full sets.
5. Connected components of the verified links are the groups so far. Members of different groups
   that met in a list may still be linked. They are told apart by what each adds to the list's
   first central member or lacks of it. If one of two linked members isn't linked to the central
   one, they must share such differences: more than about half of those that the nearer one has.
   So members are listed under their first differences, from the rarest to the most common, and
   those that meet there are compared. Members that differ in their own ways meet nobody, however
   large the family of similar texts is and whatever passage many of them add or lack.
6. Connected components of both kinds of links are the groups of near duplicates.

Inside these steps ``_id`` is a hash of a row's doc_id and text, so different texts stay apart even
if they have no doc_id or share one.

Joins spread hot lists and hot members over tasks, and no list is held in memory whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm import text as T
from feedspark.llm.repeats import packed
from feedspark.operators.components import min_label_components
from feedspark.session import materialize, release_shuffles

K = 32  # retained hashes
RUN = 3  # neighbouring retained hashes that put documents into one list
SMALL = 5  # sets up to this size can share four of five hashes and yet no run of three
CENTRAL = 4  # members of a list that all others are compared with


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order; a shorter text is one shingle."""
    data = T.LOWER[data]
    starts, ends, rows = T.word_spans(data, offsets)
    words = T.word_hashes(data, starts, ends)
    windows = T.shingle_hashes(words, shingle)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= shingle:
            yield np.unique(windows[a: b - shingle + 1])
        else:
            yield T.shingle_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs(_id, doc_id, text)`` -> _id, doc_id, n (set size), s1 and s2 (hashes of the set), sketch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.buffers(batch.column("text"))
            for a, b in T.slices(offsets):
                sets = list(shingle_sets(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], shingle))
                total = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                other = np.array([T.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(a, b - a), batch.column("doc_id").slice(a, b - a), pa.array([len(s) for s in sets]),
                     pa.array(total.view(np.int64)), pa.array(other.view(np.int64)), pa.array([s[:K].tobytes() for s in sets], pa.binary())],
                    names=["_id", "doc_id", "n", "s1", "s2", "sketch"])

    return docs.select("_id", "doc_id", "text").mapInArrow(run, "_id long, doc_id long, n long, s1 long, s2 long, sketch binary")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each run of neighbouring retained hashes, and for each pair of them in the smallest sets."""
    for batch in batches:
        data, offsets = T.buffers(batch.column("sketch"))
        values, at = data.view(np.uint64), offsets // 8
        held = np.diff(at)
        for run, has in ((RUN, held >= RUN), (RUN - 1, (held >= RUN - 1) & (held <= SMALL))):
            keys = T.shingle_hashes(values, run)
            n = np.where(has, held - run + 1, 0)
            which = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[:-1], n)
            take = pa.array(which)
            yield pa.RecordBatch.from_arrays([pa.array(keys[place].view(np.int64)), batch.column("_id").take(take), batch.column("n").take(take)],
                                             names=["key", "_id", "n"])


def _least_common(k: int, percent: int) -> float:
    """Common values, of ``k`` in a union's sketch, below which a pair is clearly under the threshold."""
    t = percent / 100
    return k * (t - 4.5 * (t * (1 - t) / max(k, 1)) ** 0.5)


def _estimates(percent: int):
    """Keep pairs whose union sketch does not put them clearly below the threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist()):
                both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                both.sort()
                twice = both[1:] == both[:-1]
                k = min(K, len(both) - int(twice.sum()))  # distinct values in the union's sketch
                first = np.flatnonzero(np.append(True, ~twice))[:k]
                common = int(twice[first[first < len(twice)]].sum())
                keep.append(common >= _least_common(k, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _full_sets(shingle: int):
    """Reader of compressed texts' full sets that keeps the last one: rows of one central member follow each other."""
    last: tuple = (None, None)

    def whole(packed: bytes) -> np.ndarray:
        data = np.frombuffer(T.unpack(packed), np.uint8)
        return next(shingle_sets(data, np.array([0, len(data)]), shingle))

    def both(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
        nonlocal last
        if a != last[0]:
            last = a, whole(a)
        return last[1], whole(b)

    return both


def _verified(shingle: int, percent: int):
    """Keep pairs whose full sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _full_sets(shingle)
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                one, two = sets(a.as_py(), b.as_py())
                both = np.concatenate([one, two])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(shingle: int, percent: int):
    """How each member b differs from the central member a, added shingles first; see ``crossing_pairs``.

    Two sets are linked if ``(100 + percent) * differences <= (100 - percent) * (sum of their sizes)``. With this,
    and as x and y differ exactly where their differences from a differ, follows how many differences linked x and y must share.
    """
    over, under = 100 + percent, 100 - percent
    kinds = [np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)]  # tell added from lacking shingles

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _full_sets(shingle)
        for batch in batches:
            told, keys = [], [np.zeros(0, np.uint64)]
            for centre, a, b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                one, two = sets(a, b)
                added, lacking = np.setdiff1d(two, one, True), np.setdiff1d(one, two, True)
                n, diff = len(two), len(added) + len(lacking)
                near = over * diff <= under * (n + len(one))
                # A common difference stands this early in both sets' order, with any partner, and with one that isn't near.
                listed = min(diff, under * n // percent + 1)
                early = min(listed, diff - (over * diff + under * (len(one) - n)) // (2 * over))
                reach = under * (200 * n + percent * (len(one) + n)) >= percent * over * diff  # of partners that are near
                size = listed if reach and not near else early
                told.append((n, diff, len(added), near, early, size, diff if size > 0 else 0))
                if size > 0:
                    keys.append(T.mix(np.concatenate([added ^ kinds[0], lacking ^ kinds[1]]) + T.mix(np.array([centre]).view(np.uint64))))
            *columns, held = zip(*told) if told else [()] * 7
            offsets = pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "b", "label")), *(pa.array(c, pa.bool_() if at == 3 else pa.int64()) for at, c in enumerate(columns)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64)))],
                names=["a", "_id", "label", "n", "diff", "added", "near", "early", "listed", "keys"])

    return run


def shared_lists(members: DataFrame) -> DataFrame:
    """``members(_id, n, sketch)`` -> key, _id, n of every inverted list with two members or more."""
    lists = members.select("_id", "n", "sketch").mapInArrow(_runs, "key long, _id long, n long")
    return lists.join(lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def _compatible(percent: int, a: str, b: str) -> Column:
    """Sets of these sizes can reach the threshold."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _ranked(lists: DataFrame) -> DataFrame:
    """key, m (weight, _id, n) of every list member; the least are the central ones."""
    weight = lists.groupBy("_id").agg(F.sum("size").alias("weight"))
    return lists.join(weight, "_id").select("key", F.struct((-F.col("weight")).alias("w"), "_id", "n").alias("m"))


def central_pairs(ranked: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a: a central member of a list, b: another member) of compatible sizes."""
    pairs = ranked.join(_least(ranked), "key").select("m", F.explode("c").alias("c"))
    return (pairs.where((F.col("m") > F.col("c")) & _compatible(percent, "m.n", "c.n"))
            .select(F.col("c._id").alias("a"), F.col("m._id").alias("b")).distinct())


def mixed_members(ranked: DataFrame, labels: DataFrame) -> DataFrame:
    """a (first central member), b (another member), label (b's group) of lists that hold several groups of ``labels(node, label)``."""
    grouped = (ranked.join(labels.withColumnRenamed("node", "_id"), F.col("m._id") == F.col("_id"), "left")
               .select("key", "m", F.coalesce("label", "m._id").alias("label")))
    mixed = (grouped.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("m").alias("c"))
             .where("low < high").select("key", F.col("c._id").alias("a")))
    return grouped.join(mixed, "key").where("a <> m._id").select("a", F.col("m._id").alias("b"), "label").distinct()


def first_differences(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """key, _id, label, n, near, early, added, lacking, diff: the differences that ``mixed_members`` are listed under.

    The order is from the rarest difference to the most common one. One that a single member has comes first and
    can't be shared, so it takes up a place but no row. ``added`` and ``lacking`` count the differences that follow.
    """
    told = materialize(_with_texts(members, texts).mapInArrow(
        _differences(shingle, percent), "a long, _id long, label long, n long, diff long, added long, near boolean, early long, listed long, keys array<long>")
        .withColumn("row", F.xxhash64("a", "_id")))
    each = (told.select("row", "added", F.posexplode("keys").alias("at", "key"))
            .select("key", "row", (F.col("at") < F.col("added")).cast("int").alias("adds")))
    shared = each.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    last_first = Window.partitionBy("row").orderBy(F.desc("holders"), "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = each.join(shared, "key").select("key", "row", F.count("*").over(last_first).alias("left"),
                                             (F.sum("adds").over(last_first) - F.col("adds")).alias("more"))
    at = F.col("diff") - F.col("left")
    return (placed.join(told.drop("keys", "added"), "row").where(at < F.col("listed"))
            .select("key", "_id", "label", "n", "near", (at < F.col("early")).alias("early"), F.col("more").alias("added"),
                    (F.col("left") - 1 - F.col("more")).alias("lacking"), "diff"))


def crossing_pairs(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of ``mixed_members`` from different groups that may be linked.

    For two linked members x and y, of which y isn't linked to the central one, the first difference that both have
    is an early one of x and among those listed of y. From what follows it in both, the join tells whether they can
    share enough.
    """
    rows = materialize(first_differences(members, texts, shingle, percent))
    far = rows.where("NOT near").select("key", *[F.col(c).alias(f"o_{c}") for c in rows.columns if c != "key"])
    shared = 1 + F.least("added", "o_added") + F.least("lacking", "o_lacking")
    possible = (100 + percent) * (F.col("diff") + F.col("o_diff") - 2 * shared) <= (100 - percent) * (F.col("n") + F.col("o_n"))
    return (rows.where("early").join(far, "key")
            .where((F.col("label") != F.col("o_label")) & (F.col("near") | F.col("o_early")) & possible & _compatible(percent, "n", "o_n"))
            .select(F.least("_id", "o__id").alias("a"), F.greatest("_id", "o__id").alias("b")).distinct())


def _least(ranked: DataFrame) -> DataFrame:
    """The ``CENTRAL`` least members of each list: of each part of it first, then of those."""
    part = F.pmod(F.xxhash64("m._id"), F.lit(16)).alias("part")
    for keys in (["key", "part"], ["key"]):
        order = Window.partitionBy(*keys).orderBy("m")
        ranked = ranked.select("key", part, "m").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CENTRAL)
    return ranked.groupBy("key").agg(F.collect_list("m").alias("c"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with the compressed texts of both."""
    return pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")


def _texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    wanted = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    return materialize(texts.join(wanted, "_id", "left_semi"))


def _likely(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't put them clearly below the threshold."""
    drawn = reps.select("_id", "sketch")
    return materialize(pairs.join(drawn.toDF("a", "sketch_a"), "a").join(drawn.toDF("b", "sketch_b"), "b")
                       .mapInArrow(_estimates(percent), "a long, b long"))


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) that their full sets show to be near duplicates."""
    return materialize(_with_texts(pairs, _texts_of(pairs, texts)).select("a", "b", "text_a", "text_b")
                       .mapInArrow(_verified(shingle, percent), "a long, b long"))


def _groups(links: DataFrame) -> DataFrame:
    """node, label (least member) of the connected components of ``links(a, b)``."""
    edges = links.select(F.col("b").alias("node"), F.col("a").alias("value")).union(links.select("a", "a"))
    return min_label_components(edges.select("node").distinct(), edges)


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels(node, label)`` after further ``links(a, b)``, which only join groups; a node without a label is its own group."""
    for end in ("a", "b"):
        links = (links.join(labels.toDF(end, "_label"), end, "left")
                 .withColumn(end, F.coalesce("_label", end)).drop("_label"))
    joined = _groups(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return (labels.join(joined.toDF("label", "_top"), "label", "left").select("node", F.coalesce("_top", "label").alias("label"))
            .union(joined.select("node", "label")).distinct())


def _row_name() -> Column:
    """Names a row by its doc_id and text; only copies of one row share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _placed(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``docs(doc_id, text)`` -> _id (see ``_row_name``), doc_id, n, component_id, kept for every row."""
    rows = docs.select(_row_name().alias("_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = materialize(sketches(rows, shingle))
    filled = known.where("n > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_id")).alias("first")
    classes = filled.groupBy("n", "s1", "s2").agg(F.min("_id").alias("rep"), first)
    members = materialize(filled.join(classes, ["n", "s1", "s2"]))
    reps = members.where("_id = rep").dropDuplicates(["_id"])
    lists = materialize(_ranked(materialize(shared_lists(reps))))
    release_shuffles(docs.sparkSession)
    texts = packed(rows.select("_id", "text"))
    central = _links(_likely(central_pairs(lists, percent), reps, percent), texts, shingle, percent)
    release_shuffles(docs.sparkSession)
    groups = _groups(central)
    release_shuffles(docs.sparkSession)
    mixed = materialize(mixed_members(lists, groups))
    met = _texts_of(mixed, texts)
    release_shuffles(docs.sparkSession)
    crossing = _links(materialize(crossing_pairs(mixed, met, shingle, percent)), met, shingle, percent)
    labels = _merged(groups, crossing).withColumnRenamed("node", "rep")
    firsts = materialize(labels.join(reps.select("rep", "first"), "rep").groupBy("label").agg(F.min("first").alias("least")))
    grouped = (members.join(labels.join(firsts, "label").select("rep", "least"), "rep", "left")
               .withColumn("first", F.coalesce("least", "first")))
    return (grouped.select("_id", "doc_id", "n", F.col("first.doc_id").alias("component_id"), (F.col("_id") == F.col("first._id")).alias("kept"))
            .union(known.where("n = 0").select("_id", "doc_id", "n", "doc_id", F.lit(True))))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs(doc_id, text)`` -> _id (the doc_id), n_shingles, component_id, kept for every row.

    Documents are linked if their distinct word shingles have ``100 * common >= percent * all``;
    a component's id is its least doc_id, or null if no member has one. Texts without words are
    linked with nothing. One document of each component is kept: the one with the least doc_id.
    Rows that share both doc_id and text are one document.
    """
    return _placed(docs, shingle, percent).select(F.col("doc_id").alias("_id"), F.col("n").alias("n_shingles"), "component_id", "kept")


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the least id stays."""
    kept = _placed(docs, shingle, percent).where("kept").select("_id").distinct()
    rows = docs.select(_row_name().alias("_id"), F.struct("*").alias("_row"))  # the input may have an _id of its own
    return rows.join(kept, "_id", "left_semi").dropDuplicates(["_id"]).select("_row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near duplicates: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(T.read_table(spark, tables_dir, "documents"), 3, 85).withColumnRenamed("_id", "doc_id")
