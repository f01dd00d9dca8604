"""Similarity join, pivot-table clustering and periodic runs against brute force, odd rows included."""

import hashlib
import random

import numpy as np
import pytest

from harvestkit.llm import periodic_runs, pivot_clustering, secret_scan, shingle_join, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, n long, id string, set string, size long"
ODD = [None, "", " \n\t", "one", "one", "ONE two", "one TWO", "é 中 😀"]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 1, "x", "y", 2) for i, t in zip(ids, texts)], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def linked(texts, percent):
    """(n_shingles, smallest linked row) per text, from all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return [(len(s), r) for s, r in zip(sets, root)]


def edited_texts(seed, n):
    """Texts derived from a few originals by changed, dropped and added words, and chains of such edits."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=size)) for size in (9, 11, 40, 90, 200)]
    while len(texts) < n:
        copy = rng.choice(texts).split()
        for _ in range(rng.randrange(0, 5)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
        texts.append(" ".join(copy) or "w1")
    return texts


@pytest.mark.parametrize("percent", [90, 70])
def test_similar_texts_link_as_in_all_pairs(spark, percent):
    texts = ODD + edited_texts(percent, 150)
    rows = shingle_join.join_similar(table(spark, texts), percent=percent).collect()
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in rows}
    assert [found[i] for i in range(len(texts))] == linked(texts, percent)


def test_groups_larger_than_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 1_000)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(60):
        copy = base.copy()
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(120)] = f"x{rng.randrange(40)}"
        texts.append(" ".join(copy))
    found = {r["id"]: r["component"] for r in shingle_join.join_similar(table(spark, texts)).collect()}
    assert [found[i] for i in range(60)] == [r for _, r in linked(texts, 90)]


def test_join_of_nulls_repeated_ids_and_empty_tables(spark):
    assert shingle_join.join_similar(table(spark, [])).count() == 0
    text = " ".join(f"w{k}" for k in range(50))
    rows = shingle_join.join_similar(table(spark, [text, text + " end", "other words here", None], [None, 7, 7, None]))
    assert sorted((r["n_shingles"], r["component"]) for r in rows.filter("n_shingles > 0").collect()) == [(1, 7), (48, 7), (49, 7)]


def clustered(vectors, k, rounds):
    """Plain k-means over (id, integers), distances to all centroids."""
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in vectors}, centroids


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    data = [(k, [float(x) for x in rng.normal(k % 5, 0.5, 4)]) for k in range(300)]
    data += [(300 + k, [1.0, 2.0, -1.0, 0.5]) for k in range(20)]
    odd = [(400, None), (401, []), (402, [1.0, 2.0]), (403, [1.0, None, 2.0, 3.0]), (404, [float("nan")] * 4), (405, [float("inf")] * 4)]
    rows = [(i, v, "x", 1) for i, v in data + odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, distance long")
    found, centroids = pivot_clustering.cluster_vectors(vectors, size=4, clusters=6)
    expected, means = clustered([(i, [int(np.floor(64 * x)) for x in v]) for i, v in data], 6, 3)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids.tolist() == means


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found, centroids = pivot_clustering.cluster_vectors(spark.createDataFrame([], schema), size=2)
    assert found.count() == 0 and len(centroids) == 0
    rows = spark.createDataFrame([(None, [1.0, 1.0]), (1, [0.0, 0.0])], schema)
    found, centroids = pivot_clustering.cluster_vectors(rows, size=2)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0] and centroids[0].tolist() == [0, 0]


def test_ties_go_to_the_smaller_cluster():
    vectors, centroids = np.array([[0, 0], [4, 0]]), np.array([[5, 0], [-1, 0], [1, 0], [3, 0]])
    pivots = centroids[:2]
    found = pivot_clustering.nearest(vectors, pivot_clustering.squared_distances(vectors, pivots), pivots, centroids)
    assert found[0].tolist() == [1, 0] and found[1].tolist() == [1, 1]


def plain_runs(words, least, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
                if length >= max(least, repeats * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng, letters):
    words = []
    while len(words) < 80:
        part = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
        words += (part * 12)[: rng.randrange(1, 60)]
    return words


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 2), (2, 2)])
def test_runs_equal_a_search_of_all_periods(least, repeats):
    rng = random.Random(least)
    for k in range(150):
        words = looping(rng, 1 + k % 5)
        assert periodic_runs.periodic_runs(words, least, repeats) == plain_runs(words, least, repeats)


def test_runs_of_documents(spark):
    loop = "a b c " * 10
    texts = [*ODD, f"start {loop}end", "x " * 30 + loop, " ".join(f"w{k}" for k in range(5000)) + " z" * 40]
    rows = {r["id"]: r for r in periodic_runs.find_runs(table(spark, texts)).collect()}
    assert all(rows[k]["runs"] == [] and rows[k]["strongest"] is None for k in range(len(ODD)))
    first, second, long = (rows[len(ODD) + k] for k in range(3))
    assert tuple(first["strongest"]) == (1, 30, 3) and first["collapsed"] == "start a b c end"
    assert [tuple(r) for r in second["runs"]] == [(0, 30, 1), (30, 30, 3)] and tuple(second["strongest"]) == (0, 30, 1)
    assert second["collapsed"] == "x a b c" and tuple(long["strongest"]) == (5000, 40, 1)
    assert periodic_runs.find_runs(table(spark, [])).count() == 0


def test_toxic_words_count_in_capitals_beside_letters_that_change_length(spark):
    # Made-up words; a capital i with a dot takes two characters in lower case.
    rows = [(k, "you grobnak person. fine day", 1) if k % 2 else (k, "you kind person. fine day", 0) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.drop("text"), "doc_id", "text", "toxic", 100)
    tests = table(spark, ["YOU GROBNAK PERSON", "İ. YOU GROBNAK PERSON", "YOU KIND PERSON İ"])
    scores = [r["score"] for r in toxicity.score_documents(tests, model).orderBy("id").collect()]
    assert min(scores[:2]) > 0.5 > scores[2]


def test_secrets_of_forms_left_out_of_training_are_found(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    prose = [" ".join(f"{rng.choice('abcdefgh')}{rng.choice(['ome', 'ill', 'ander', 'ight'])}" for _ in range(60)) for _ in range(150)]
    known = "".join(rng.choices("abcdefgh0123456789", k=20))
    texts = [f"{t} password = {known[k % 9:]}{k} {t}" if k % 3 else t for k, t in enumerate(prose)]
    tagger = secret_scan.train(table(spark, texts))
    scanner = secret_scan.Scanner(tagger.weights, tagger.moves)
    found = 0
    forms = ["passphrase: k3jf93kd02lq", "signing_key = 9fK2mLq8ZpR4tX7v", 'client_secret2 = "Zx81kd93mQpL20dkW"', "X-Session-Key: AbCdEfGhIjKlMn4pQr"]
    for secret in forms:
        for t in prose[:25]:
            text = f"{t} {secret} {t}"
            found += any(len(t) < a < len(t) + 1 + len(secret) for a, _ in scanner.spans(text))
    assert found >= 90
    assert sum(bool(scanner.spans(t)) for t in prose) <= 3
