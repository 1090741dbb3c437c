"""The distributed product-store jobs equal a sequential replay of the log in seq order."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedspark.operators import asof
from feedspark.operators import keyed as K
from feedspark.plans import products as P
from tests import product_model as M
from tests.compare import _norm, canon_json


def rows_of(rows, json_cols=()):
    return Counter(tuple(canon_json(v) if i in json_cols and v is not None else _norm(v, 12)
                         for i, v in enumerate(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data(request):
    root = request.getfixturevalue(request.param)
    items, reqs = M.load(root)
    return root, items, reqs


def test_replay_and_batches(spark, data):
    root, items, reqs = data
    replies = []
    st, outcomes, feed = M.replay(items, reqs, replies=replies)
    assert rows_of(P.request_replay(spark, root).collect(), (2,)) == rows_of(M.store_rows(st), (2,))
    assert rows_of(P.product_scan(spark, root).collect(), (2,)) == rows_of(M.store_rows(items), (2,))
    for ops, fn in ((("put",), P.product_puts), (("patch",), P.product_patches)):
        assert rows_of(fn(spark, root).collect(), (2,)) == rows_of(M.store_rows(M.replay(items, reqs, ops=ops)[0]), (2,))
    assert rows_of(P.request_outcomes(spark, root).collect()) == rows_of(outcomes)
    assert rows_of(P.product_change_feed(spark, root).collect(), (3, 4)) == rows_of(feed, (3, 4))
    assert rows_of(P.request_reply_bodies(spark, root).collect(), (2,)) == rows_of(replies, (2,))
    summary = Counter((route, status) for _, route, _, status in outcomes)
    named = {k: {o[2] for o in outcomes if (o[1], o[3]) == k} - {None} for k in summary}
    assert rows_of(P.request_status_summary(spark, root).collect()) == rows_of([(*k, n, len(named[k])) for k, n in summary.items()])


def test_as_of_and_deletes(spark, data):
    root, items, reqs = data
    seqs = sorted(r["seq"] for r in reqs)
    cut = seqs[len(seqs) // 3]
    got = P.products_as_of_seq(spark, root, as_of_seq=cut).collect()
    assert rows_of(got, (2,)) == rows_of(M.store_rows(M.replay(items, reqs, as_of=cut)[0]), (2,))
    below = P.products_as_of_seq(spark, root, as_of_seq=seqs[0] - 1).collect()
    assert rows_of(below, (2,)) == rows_of(M.store_rows(items), (2,))
    dels = {c["productId"] for c in map(M.classify, reqs) if c["route"] == "delete" and c["valid"]}
    kept = {k: v for k, v in items.items() if k not in dels}
    gone = {k: v for k, v in items.items() if k in dels}
    exp = [r + (False,) for r in M.store_rows(kept)] + [r + (True,) for r in M.store_rows(gone)]
    assert rows_of(P.product_deletes(spark, root).collect(), (2,)) == rows_of(exp, (2,))


def test_lookup_routing_and_top(spark, data):
    root, items, reqs = data
    cls = [M.classify(r) for r in reqs]
    exp = [(c["seq"], c["productId"], 200 if c["productId"] in items else 404) for c in cls
           if c["route"] == "get" and c["productId"] is not None]
    got = [(r["seq"], r["productId"], r["statusCode"]) for r in P.product_lookup(spark, root).collect()]
    assert rows_of(got) == rows_of(exp)
    routing = [(c["seq"], c["route"], c["productId"], c["update_key"], c["update_value"], c["body_ok"]) for c in cls]
    assert rows_of(P.request_routing(spark, root).collect(), (4,)) == rows_of(routing, (4,))
    n = Counter(c["productId"] for c in cls if c["productId"] is not None)
    top = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["productId"], r["requests"]) for r in P.top_requested_products(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_item_json_and_inventory(spark, data):
    root, items, _ = data
    got = {r["productId"]: json.loads(r["json"]) for r in P.item_json_export(spark, root).collect()}
    assert got == {k: {"productId": k, **v} for k, v in items.items()}
    have, nulls = Counter(), Counter()
    for v in items.values():
        for k, x in v.items():
            have[k] += 1
            nulls[k] += x is None
    exp = [(k, have[k], nulls[k]) for k in have]
    assert rows_of(P.product_attribute_inventory(spark, root).collect()) == rows_of(exp)


def test_carry_forward_split_timeline(spark):
    # Made-up timeline: one hot key with many events and a second key.
    rows = [("hot", i, (i if i % 7 == 0 else None)) for i in range(1, 400)] + [("cold", 5, 1), ("cold", 9, None)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    expected = {}
    last = {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(k, s)] = last.get(k)
        if v is not None:
            last[k] = v
    for bucket_rows in (asof.DEFAULT_BUCKET_ROWS, 10, 1):
        got = {(r["k"], r["seq"]): r["prev"] for r in asof.carry_forward(df, ["k"], "seq", "v", "prev", bucket_rows).collect()}
        assert got == expected


def test_many_buckets(spark, sf001, monkeypatch):
    """Timelines and running totals cut into many buckets give the same replies."""
    items, reqs = M.load(sf001)
    replies = []
    M.replay(items, reqs, replies=replies)
    monkeypatch.setattr(P, "order_buckets", lambda df, order: asof.order_buckets(df, order, 20))
    assert rows_of(P.request_reply_bodies(spark, sf001).collect(), (2,)) == rows_of(replies, (2,))


def test_golden_request_log(spark):
    # Made-up request log, applied to an empty store.
    def req(seq, method, path, body=None, qp=None):
        return (seq, method, path, qp, body)
    log = [
        req(1, "POST", "/product", '{"productId": "a", "color": "red", "price": 5}'),
        req(2, "PATCH", "/product", '{"productId": "a", "updateKey": "price", "updateValue": 7}'),
        req(3, "PATCH", "/product", '{"productId": "b", "updateKey": "color", "updateValue": "blue"}'),
        req(4, "POST", "/product", '{"productId": "c", "x": 1}'),
        req(5, "DELETE", "/product", '{"productId": "c"}'),
        req(6, "POST", "/product", '{"productId": "d", "x": 1}'),
        req(7, "POST", "/product", '{"productId": "d", "y": 2}'),
        req(8, "POST", "/product", '{"productId": "e", "x": 1}'),
        req(9, "DELETE", "/product", '{"productId": "e"}'),
        req(10, "PATCH", "/product", '{"productId": "e", "updateKey": "y", "updateValue": 3}'),
        req(11, "GET", "/product", qp={"productId": "a"}),
        req(12, "GET", "/product", qp={"productId": "c"}),
        req(13, "GET", "/health"),
        req(14, "PUT", "/product", '{"productId": "a"}'),
        req(15, "POST", "/product", '{"productId": "z", "cut'),
        req(16, "POST", "/product", '{"productId": "z", "x": 1}] junk'),
        req(17, "DELETE", "/product", '{"productId": "a"}}'),
        req(18, "PATCH", "/product", '{"productId": "a", "updateKey": "price", "updateValue": 9}, "y": {}'),
    ]
    reqs = spark.createDataFrame(log, "seq bigint, httpMethod string, path string, "
                                      "queryStringParameters map<string,string>, body string")
    empty = spark.createDataFrame([], "productId string, attrs map<string,variant>")
    final = K.replay(empty, K.changes(K.classify(reqs)))
    got = {r["productId"]: {k: json.loads(v) for k, v in (r["attrs"] or {}).items()}
           for r in final.select("productId", F.transform_values("attrs", lambda k, v: F.to_json(v)).alias("attrs")).collect()}
    assert got == {"a": {"color": "red", "price": 7}, "b": {"color": "blue"}, "d": {"y": 2}, "e": {"y": 3}}


REQUESTS = "seq bigint, httpMethod string, path string, queryStringParameters map<string,string>, body string"


def test_request_bodies_are_parsed_once(spark):
    """The plan holds one parse of the body, not one for each condition on what the body holds."""
    reqs = spark.createDataFrame([], REQUESTS)
    plan = K.changes(K.classify(reqs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_requests_with_missing_parts_keep_their_row(spark):
    # Made-up requests: no method, no path, no body, an empty body, no id, and one sent twice.
    put = '{"productId": "a", "x": 1}'
    log = [(1, None, "/product", None, put), (2, "POST", None, None, put), (3, "POST", "/product", None, None),
           (4, "PATCH", "/product", None, ""), (5, "DELETE", "/product", None, "{}"), (6, "GET", "/product", None, put),
           (7, "POST", "/product", None, put), (7, "POST", "/product", None, put)]
    got = K.classify(spark.createDataFrame(log, REQUESTS)).select("seq", "route", "productId", "body_ok", "valid").collect()
    assert sorted(map(tuple, got)) == [
        (1, "not_found", None, None, False), (2, "not_found", None, None, False), (3, "put", None, False, False),
        (4, "patch", None, False, False), (5, "delete", None, True, False), (6, "get", None, None, False),
        (7, "put", "a", True, True), (7, "put", "a", True, True)]


def test_replay_with_unusual_items(spark):
    """The last write of an item is computed once, and items without an id or attributes stay."""
    items = [(None, '{"x": 1}'), ("a", '{"x": 1, "y": 2}'), ("b", None), ("c", "{}"), ("d", '{"x": 1}'), ("e", '{"x": 1}')]
    store = K.store_from_items(spark.createDataFrame(items, "productId string, item string"))
    steps = [("a", 1, "patch", "x", 5), ("a", 2, "patch", "x", None), ("b", 3, "patch", "x", 1), ("c", 4, "patch", "z", 3),
             ("d", 5, "patch", "x", 9), ("d", 6, "delete", None, None), ("e", 7, "patch", "q", 1), ("e", 8, "delete", None, None),
             ("e", 9, "patch", "r", 2), ("new", 10, "patch", "x", 1), ("gone", 11, "delete", None, None)]
    changes = spark.createDataFrame(steps, "productId string, seq bigint, op string, pkey string, v int").selectExpr(
        "productId", "seq", "op", "cast(null as map<string,variant>) AS attrs", "pkey",
        "CASE WHEN op = 'patch' THEN parse_json(coalesce(string(v), 'null')) END AS pvalue")
    final = K.replay(store, changes)
    assert Counter(map(tuple, K.store_rows(final).collect())) == Counter([
        (None, "x", "1"), ("a", "x", "null"), ("a", "y", "2"), ("b", None, None), ("c", "z", "3"), ("e", "r", "2"), ("new", "x", "1")])
    assert final._jdf.queryExecution().optimizedPlan().toString().count(" max_by(") == 2
