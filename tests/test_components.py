"""Connected components on small built graphs equal a union-find over the same edges."""

from __future__ import annotations

import random

from feedspark.operators.components import min_label_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, v in edges:
        if v in first:
            a, b = find(first[v]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[v] = n
    return {n: find(n) for n in nodes}


def run(spark, nodes, edges, **kw):
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "node string, value string")
    return {r["node"]: r["label"] for r in min_label_components(nd, ed, **kw).collect()}


def shuffled_path(rng, n, tag):
    names = [f"{tag}{i:05d}" for i in range(n)]
    rng.shuffle(names)
    return names, [(names[i], f"{tag}v{i}") for i in range(n - 1)] + [(names[i + 1], f"{tag}v{i}") for i in range(n - 1)]


def test_long_paths_converge_in_few_rounds(spark):
    rng = random.Random(7)
    nodes, edges = [], []
    for tag, n in (("a", 1500), ("b", 300), ("c", 2)):
        ns, es = shuffled_path(rng, n, tag)
        nodes += ns
        edges += es
    nodes += ["lonely", ""]
    got = run(spark, nodes, edges, max_rounds=30)
    assert got == union_find(nodes, edges)


def test_random_graph_with_hot_value(spark):
    rng = random.Random(11)
    nodes = [f"k{i:04d}" for i in range(600)]
    edges = [(rng.choice(nodes), f"v{rng.randrange(700)}") for _ in range(500)]
    edges += [(n, "hot") for n in nodes[::3]]
    edges += edges[:50]
    got = run(spark, nodes, edges)
    assert got == union_find(nodes, edges)


def test_no_edges(spark):
    nodes = ["b", "a", "", "c"]
    got = run(spark, nodes, [])
    assert got == {n: n for n in nodes}
