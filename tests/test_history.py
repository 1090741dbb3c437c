"""Landed-file history jobs equal single-machine models over the same files."""

from __future__ import annotations

from collections import Counter

import pytest

from feedspark.plans import history as P
from tests import history_model as H
from tests.compare import _norm


def norm(rows):
    return Counter(tuple(_norm(v, 12) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data(request):
    root = request.getfixturevalue(request.param)
    files, content = H.load(root)
    return root, files, content


def test_snapshot_diff(spark, data):
    root, files, content = data
    assert norm(P.file_snapshot_diff(spark, root).collect()) == norm(H.snapshot_diff(files, content))


def test_history_versions(spark, data, tmp_out):
    root, files, content = data
    for _ in range(2):  # again without new files: nothing changes
        got = P.catalog_history_scd2(spark, root, out_dir=f"{tmp_out}/h").collect()
        assert norm(got) == norm(H.history(files, content))


def test_upsert_keeps_last_file(spark, data, tmp_out):
    root, files, content = data
    got = {(r["NDC"], r["file_path"]) for r in P.catalog_upsert_merge(spark, root, out_dir=f"{tmp_out}/c").collect()}
    assert got == set(H.last_file_per_key(files, content).items())


def test_components(spark, sf01):
    assert norm(P.generic_equivalence_groups(spark, sf01).collect()) == norm(H.components(sf01))


def _virtual_files(spark, root):
    """Made-up landing files cut from the real landing lines, with tied and out-of-order
    modification times: (path, time, source file, line filter)."""
    import datetime as dt
    src = [f for f, _ in H.load(root)[0]]
    t = [dt.datetime(2030, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    return [("landing/m25/v/a.txt", t[1], src[0], "line_no % 2 = 1"),
            ("landing/m25/v/b.txt", t[1], src[-1], "line_no % 2 = 0"),
            ("landing/m25/v/c.txt", t[0], src[0], "true"),
            ("landing/m25/v/d.txt", t[2], src[-1], "line_no % 3 = 0")]


def test_upsert_files_in_any_arrival_order(spark, data, tmp_out):
    from pyspark.sql import functions as F
    from feedspark.sources.tables import feed_lines
    root, _, _ = data
    lines = feed_lines(spark, root)
    virt = _virtual_files(spark, root)
    parts = {p: lines.where(F.col("file_path") == src).where(cond).withColumn("file_path", F.lit(p))
             for p, _, src, cond in virt}
    listing = spark.createDataFrame([(p, ts, 1) for p, ts, _, _ in virt],
                                    "file_path string, modified_at timestamp, size_bytes bigint")
    files = P.landed_files(listing)

    whole = P.upsert_files(None, parts["landing/m25/v/a.txt"].unionByName(parts["landing/m25/v/b.txt"])
                           .unionByName(parts["landing/m25/v/c.txt"]).unionByName(parts["landing/m25/v/d.txt"]),
                           files)
    expected = norm(whole.collect())

    model_files = sorted(((p, ts) for p, ts, _, _ in virt), key=lambda f: f[0], reverse=True)
    model_files.sort(key=lambda f: f[1])
    content = {p: {} for p, _ in model_files}
    for p, part in parts.items():
        for (line,) in part.select("line").collect():
            v = H.value(line)
            k, c = H.key_code(v)
            if c in H.CODES:
                content[p].setdefault(k, Counter())[v] += 1
    assert {(r["NDC"], r["file_path"]) for r in whole.collect()} == set(
        H.last_file_per_key(model_files, content).items())

    for order in (["d", "c", "b", "a"], ["a", "b", "c", "d", "a"], ["c", "a", "d", "b"]):
        catalog = None
        for i, name in enumerate(order):
            merged = P.upsert_files(catalog, parts[f"landing/m25/v/{name}.txt"], files)
            path = f"{tmp_out}/fold-{''.join(order)}-{i}"
            merged.write.parquet(path)
            catalog = spark.read.parquet(path)
        assert norm(catalog.collect()) == expected, order
