"""Operators against brute-force Python versions on small built inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestkit.operators import graph
from harvestkit.operators.graph import membership_components, pagerank, undirected_edges
from harvestkit.operators.ids import assign_dense_ids
from harvestkit.operators.pairs import cooccurring_pairs
from harvestkit.operators.sampling import sample_per_group
from harvestkit.operators.similarity import jaccard_self_join
from harvestkit.operators.sketches import frequent_items


def test_dense_ids_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(0, 200000), p, rng.randrange(0, 5)) for p in range(3) for _ in range(300)]
    rows = list({(a, b): (a, b, c) for a, b, c in rows}.values())
    df = spark.createDataFrame(rows, "s long, p int, w int").repartition(7)
    out = assign_dense_ids(df, ["s", "p"], {"id": F.lit(1), "start": F.col("w")}, bucket_width=1000)
    got = sorted((r.s, r.p, r.id, r.start) for r in out.collect())
    ordered = sorted(rows)
    run = 0
    for i, (s, p, w) in enumerate(ordered):
        assert got[i] == (s, p, i + 1, run + 1)
        run += w


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_membership_components(spark):
    rng = random.Random(5)
    members = [(f"n{rng.randrange(60):02d}", rng.randrange(40)) for _ in range(90)]
    members.append(("n99", 1000))
    got = {r.node: r.component for r in membership_components(spark.createDataFrame(members, "node string, group int")).collect()}
    groups = {}
    for n, g in members:
        groups.setdefault(g, []).append(n)
    pairs = [(a, b) for ns in groups.values() for a, b in itertools.combinations(ns, 2)]
    assert got == _union_find(pairs, {n for n, _ in members})


def test_pagerank_matches_power_iteration(spark):
    members = [("a", 1), ("b", 1), ("c", 1), ("c", 2), ("d", 2), ("e", 3), ("f", 4), ("g", 4)]
    df = spark.createDataFrame(members, "node string, group int")
    got = {r.node: r.rank for r in pagerank(df.select("node"), undirected_edges(df)).collect()}
    nodes = sorted({n for n, _ in members})
    idx = {n: i for i, n in enumerate(nodes)}
    nbr = {n: set() for n in nodes}
    for g in {g for _, g in members}:
        ns = [n for n, gg in members if gg == g]
        for a, b in itertools.permutations(ns, 2):
            nbr[a].add(b)
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if not nbr[v])
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u in nodes:
            for v in nbr[u]:
                new[idx[v]] += 0.85 * r[idx[u]] / len(nbr[u])
        r = new
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-7


def plans_of_rounds(monkeypatch):
    plans, advance = [], graph._advance
    monkeypatch.setattr(graph, "_advance", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or advance(df))
    return plans


def test_components_send_no_nodes_through_the_driver(spark, monkeypatch):
    plans = plans_of_rounds(monkeypatch)
    membership_components(spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "node string, group int"))
    assert plans and not any("Broadcast" in p for p in plans)


def test_ranks_send_no_nodes_through_the_driver(spark, monkeypatch):
    plans = plans_of_rounds(monkeypatch)
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], "src string, dst string")
    pagerank(edges.select(F.col("src").alias("node")), edges, tol=0.01)
    assert plans and not any("Broadcast" in p for p in plans)


def test_cooccurring_pairs(spark):
    rows = [(1, "x"), (1, "y"), (1, "y"), (2, "x"), (2, "y"), (2, "z"), (3, None)]
    got = {(r.item_a, r.item_b): r.n_groups for r in cooccurring_pairs(spark.createDataFrame(rows, "g int, i string"), "i", "g").collect()}
    assert got == {("x", "y"): 2, ("x", "z"): 1, ("y", "z"): 1}


def test_jaccard_join_is_exact(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(12)]
    sets = {}
    for k in range(80):
        s = set(rng.sample(vocab, rng.randrange(3, 7)))
        sets[f"t{k:03d}"] = sorted(s)
    df = spark.createDataFrame(list(sets.items()), "k string, toks array<string>")
    got = {(r.key_a, r.key_b): r.jaccard for r in jaccard_self_join(df, "k", "toks", 0.6).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.6:
            expected[(a, b)] = j
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_jaccard_join_of_all_sizes(spark, threshold):
    rng = random.Random(5)
    sets = {}
    for k in range(60):
        s = rng.sample(range(130), rng.choice([1, 2, 3, 4, 5, 7, 9, 12, 17, 19, 21, 23, 50, 95]))
        for copy in range(3):
            sets[f"{k}-{copy}"] = {x for x in s if rng.random() > 0.05 * copy} | {rng.randrange(130) for _ in range(copy)}
    df = spark.createDataFrame([(k, [f"w{x}" for x in s]) for k, s in sets.items()], "k string, toks array<string>")
    got = [(r.key_a, r.key_b, round(r.jaccard, 9)) for r in jaccard_self_join(df, "k", "toks", threshold).collect()]
    scored = [(a, b, len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)) for a, b in itertools.combinations(sorted(sets), 2)]
    assert sorted(got) == [(a, b, round(j, 9)) for a, b, j in scored if j >= threshold - 1e-9]


def test_jaccard_join_of_common_tokens(spark):
    # 2,000 sets of five of 30 tokens: nearly every two share a token.
    rng = random.Random(6)
    rows = [(k, [f"w{x}" for x in rng.sample(range(30), 5)]) for k in range(2_000)]
    found = jaccard_self_join(spark.createDataFrame(rows, "k int, toks array<string>"), "k", "toks", 0.8)
    same = {}
    for k, toks in rows:
        same.setdefault(frozenset(toks), []).append(k)
    assert found.count() == sum(len(v) * (len(v) - 1) // 2 for v in same.values())


def test_frequent_items_bounds(spark):
    rng = random.Random(2)
    items = ["hot"] * 500 + ["warm"] * 60 + [f"cold{i}" for i in range(3000)] + ["edge"] * 20
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "k string").repartition(4)
    got = {r.item: r.est_rows for r in frequent_items(df, "k", 0.005).collect()}
    n = len(items)
    assert "hot" in got and "warm" in got
    assert all(c / n >= 0.004 for c in [items.count(k) for k in got])
    assert abs(got["hot"] - 500) <= 0.01 * 500 + n / 201


def test_sample_per_group(spark):
    rows = [(i, "big" if i % 3 else f"small{i % 2}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, cls string")
    a = sample_per_group(df, "cls", "id", 25, seed=1).collect()
    b = sample_per_group(df, "cls", "id", 25, seed=1).collect()
    assert sorted(a) == sorted(b)
    sizes = {}
    for r in a:
        sizes[r.cls] = sizes.get(r.cls, 0) + 1
    assert sizes == {"big": 25, "small0": 25, "small1": 25}
    assert len({r.id for r in a}) == len(a)


def test_cooccurring_pairs_with_large_groups(spark):
    rng = random.Random(9)
    items = [f"k{i:02d}" for i in range(30)]
    rows = []
    for g in range(40):
        size = 12 if g < 4 else rng.randrange(1, 5)
        rows += [(g, x) for x in rng.sample(items, size)]
    rows += [(1, "k00"), (None, "k01"), (2, None)]
    df = spark.createDataFrame(rows, "g int, i string")
    groups = {}
    for g, x in rows:
        if g is not None and x is not None:
            groups.setdefault(g, set()).add(x)
    for threshold in (1, 2, 3):
        want = {}
        for members in groups.values():
            for a, b in itertools.combinations(sorted(members), 2):
                want[(a, b)] = want.get((a, b), 0) + 1
        want = {k: v for k, v in want.items() if v >= threshold}
        got = {(r.item_a, r.item_b): r.n_groups
               for r in cooccurring_pairs(df, "i", "g", threshold).collect()}
        assert got == want, threshold
