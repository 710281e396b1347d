"""Graph jobs against brute-force versions on small graphs built by the test."""

import random
import uuid

import numpy as np
import pytest

from dropstat.operators.graph import connected_components, pagerank


def union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in n_ids if find(j) == find(i)) for i in n_ids}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    ids = list(range(60))
    # A long chain, a hub and scattered pairs, plus isolated vertices.
    edges = [(i, i + 1) for i in range(20, 40)] + [(5, j) for j in range(6, 15)]
    edges += [(rng.randrange(40, 55), rng.randrange(40, 55)) for _ in range(8)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == union_find(ids, edges)


def power_iteration(n, edges, d=0.85, tol=1e-12):
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[s, t] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        inflow = np.zeros(n)
        for s in range(n):
            if out[s] > 0:
                inflow += r[s] * w[s] / out[s]
        new = (1 - d) / n + d * (inflow + dangling / n)
        if np.abs(new - r).max() < tol:
            return new
        r = new


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    n = 12
    edges = [(rng.randrange(n), rng.randrange(n), float(rng.randint(1, 3))) for _ in range(25)]
    edges = [(s, t, x) for s, t, x in edges if s != t]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.id: r.score for r in pagerank(v, e).collect()}
    want = power_iteration(n, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - want[i]) < 1e-8


def test_pagerank_computes_its_edges_once(spark, tmp_path):
    def traced(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    ring = spark.range(0, 4, 1, 1).selectExpr("id src", "(id * id + 1) % 4 dst", "1D weight")
    scores = pagerank(spark.range(4), ring.mapInPandas(traced, ring.schema))
    assert sum(row.score for row in scores.collect()) == pytest.approx(1)
    assert len(list(tmp_path.iterdir())) <= 2  # Spark may compute what it checkpoints twice
