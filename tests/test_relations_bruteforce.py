"""Graph and similarity queries on the stored tables against brute force."""

import itertools
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from harvestkit import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_dataset_clusters(spark, folder):
    hits = {}
    for h in pq.read_table(f"{folder}/hit_records.parquet").to_pylist():
        hits.setdefault((h["response_seq"], h["hit_pos"]), h)
    by_key = defaultdict(list)
    for k, h in hits.items():
        if h["doi"]:
            by_key[("doi", h["doi"])].append(k)
        if h["project_url"]:
            by_key[("url", h["project_url"])].append(k)
    links = [(ks[0], k) for ks in by_key.values() for k in ks[1:]]
    want = _components(list(hits), links)
    got = {(r.response_seq, r.hit_pos): ((r.cluster_seq, r.cluster_pos), r.cluster_size)
           for r in jobs.dataset_clusters(spark, folder).collect()}
    assert got == want


def test_creator_communities(spark, folder):
    people = [r for r in pq.read_table(f"{folder}/person_role.parquet").to_pylist() if r["name"] is not None]
    by_project = defaultdict(list)
    for r in people:
        by_project[r["project_id"]].append(r["name"])
    links = [(ns[0], n) for ns in by_project.values() for n in ns[1:]]
    want = _components({r["name"] for r in people}, links)
    got = {r.name: (r.community, r.size) for r in jobs.creator_communities(spark, folder).collect()}
    assert got == want


def _words(title):
    return {w for w in re.split(r"[^\w]|_", title.lower()) if w}


def test_near_duplicate_titles(spark, folder):
    titles = {r["title"] for r in pq.read_table(f"{folder}/projects.parquet").to_pylist() if r["title"] is not None}
    sets = {t: _words(t) for t in titles}
    sets = {t: w for t, w in sets.items() if len(w) >= 3}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r.title_a, r.title_b): r.jaccard for r in jobs.near_duplicate_titles(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)
