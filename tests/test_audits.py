"""The price audit, the compacted request log and the pay model against plain computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedspark.functions import sql as S
from feedspark.operators.spelling import similar_pairs
from feedspark.plans import feed, prices, products, snapshots
from tests import product_model as M
from tests.compare import duckdb_con


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_compacted_log_replays_to_the_same_store(spark, root, tmp_out):
    items, reqs = M.load(root)
    want = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        c = M.classify(r)
        if c["valid"]:
            of_key = want.setdefault(c["productId"], {})
            if c["route"] != "patch":
                of_key.clear()
            of_key[c["update_key"]] = (r["seq"], c["productId"], c["route"], c["update_key"], r["body"])
    want = {row for k, rows in want.items() for row in rows.values() if row[2] != "delete" or k in items}
    got = products.request_log_compaction(spark, root, tmp_out).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    kept = {r["seq"] for r in got}
    assert M.replay(items, [r for r in reqs if r["seq"] in kept])[0] == M.replay(items, reqs)[0]


def test_price_audit(spark, root):
    con = duckdb_con(root)
    rows = snapshots.registered_snapshot_table(spark, root).select("file_path", "line_no", "NDC", "datetime", "WACUnitPrice").toPandas()
    con.register("exported", rows)
    want = con.execute(f"""
        WITH p AS (SELECT NDC, date, max(price) AS price FROM ({prices._VALID_FILTERED_SQL}) WHERE code = 'Q01' GROUP BY NDC, date),
        e AS (SELECT *, strftime(try_strptime(datetime, '%Y-%m-%d'), '%Y%m%d') AS day,
                     CASE WHEN regexp_full_match(WACUnitPrice, '[0-9]+([.][0-9]+)?') THEN WACUnitPrice::double END AS own FROM exported)
        SELECT file_path, line_no, e.NDC, datetime, own, price, date, own IS NOT DISTINCT FROM price
        FROM e ASOF LEFT JOIN p ON e.NDC = p.NDC AND e.day >= p.date""").fetchall()
    got = [tuple(r) for r in prices.snapshot_price_audit(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_price_in_force_at_its_edges(spark):
    # Made-up prices: two on one date, and one dated after every snapshot.
    known = spark.createDataFrame([("a", "20220101", 1.0), ("a", "20220101", 3.0), ("a", "20220105", 2.0), ("b", "20230101", 9.0)],
                                  "NDC string, date string, price double")
    asked = spark.createDataFrame([("a", d) for d in ("20211231", "20220101", "20220104", "20220105")] + [("b", "20220101"), ("c", "20220101")],
                                  "NDC string, date string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in prices.price_in_force(known, asked).collect()}
    assert [found["a", d] for d in ("20211231", "20220101", "20220104", "20220105")] == [
        (None, None), (3.0, "20220101"), (3.0, "20220101"), (2.0, "20220105")]
    assert found["b", "20220101"] == found["c", "20220101"] == (None, None)


def test_similar_names(spark):
    names = ["", "a", "ab", "abc", "abcd", "ba", "b", "é", "éa", "codeine", "codiene", "kodein", "aaaa", "aaaaaa", None, "ab"]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    known = {n for n in names if n is not None}
    for most in (1, 2):
        want = {(a, b, distance(a, b)) for a in known for b in known if a.encode() < b.encode() and distance(a, b) <= most}
        got = similar_pairs(spark.createDataFrame([(n,) for n in names], "name string"), "name", most).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_lookalike_drug_names(spark, root):
    # DuckDB's distance counts bytes, so only names in ASCII are compared with it.
    want = duckdb_con(root).execute(f"""
        WITH n AS (SELECT translate({S.text('value', 50, 90)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
                          count(DISTINCT NDC) AS products
                   FROM ({S.records_sql(where=" AND code = 'P01'")}) GROUP BY 1)
        SELECT a.name, b.name, levenshtein(a.name, b.name), a.products, b.products
        FROM n a JOIN n b ON a.name < b.name AND levenshtein(a.name, b.name) <= 2
        WHERE a.name <> '' AND b.name <> '' AND strlen(a.name || b.name) = length(a.name || b.name)""").fetchall()
    got = [tuple(r) for r in feed.lookalike_drug_names(spark, root).collect()]
    assert sorted(r for r in got if (r[0] + r[1]).isascii()) == sorted(want) and want


def test_snapshot_becomes_keyed_items(spark, root, tmp_out):
    want = {r["NDC"]: r for r in snapshots.latest_snapshot_export(spark, root, out_root=f"{tmp_out}/a").orderBy("id").collect()}
    got = snapshots.feed_to_keyed_catalog(spark, root, out_root=f"{tmp_out}/b").collect()
    assert len(got) == len(want) and {(r["NDC"], int(r["id"]), r["NDCName"] or None) for r in got} == {
        (k, r["id"], r["NDCName"] or None) for k, r in want.items()}


def test_estimates_are_close(spark, root):
    con = duckdb_con(root)
    exact = dict(con.execute(f"SELECT file_path, count(DISTINCT NDC) FROM ({S.records_sql()}) GROUP BY 1").fetchall())
    got = {r["file_path"]: r["approx_keys"] for r in feed.approx_distinct_keys_per_file(spark, root).collect()}
    assert got.keys() == exact.keys() and all(abs(got[f] - n) <= 0.05 * n for f, n in exact.items())
    q01 = S.records_sql(where=" AND code = 'Q01'")
    values = [v for v, in con.execute(f"SELECT {S.price('value', 27, 40)} AS p FROM ({q01}) WHERE p IS NOT NULL ORDER BY p").fetchall()]
    n, *found = prices.wac_price_quantiles(spark, root).first()
    assert n == len(values)
    for share, value in zip((0.5, 0.9, 0.99), found):
        slack = n // 1_000 + 1
        at = int(share * n)
        assert values[max(0, at - slack)] <= value <= values[min(n - 1, at + slack)]


def test_lists_of_shortened_names_are_not_broadcast(spark):
    """A few names make many texts, so the lists must not be sent whole to every executor."""
    names = spark.createDataFrame([("abcde",), ("abcdx",), ("vwxyz",)], "name string")
    pairs = similar_pairs(names, "name", 2)
    assert [tuple(r) for r in pairs.collect()] == [("abcde", "abcdx", 1)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
