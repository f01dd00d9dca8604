"""Related datasets, term suggestions, reviews, identities and site health against brute force."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from harvestkit import jobs
from harvestkit.plans import associations, identities, reliability
from harvestkit.plans.discovery import related_datasets, search_term_suggestions
from harvestkit.schemas import TABLES
from harvestkit.sources.tables import read_table
from harvestkit.streaming import requests
from harvestkit.streaming.common import read_stream


def frame(spark, table, rows):
    blank = dict.fromkeys(TABLES[table].fieldNames())
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], TABLES[table])


def words(text):
    return [w for w in regex.split(r"[^\p{L}\p{Nd}]+", text.lower()) if w]


def latest_projects(spark, folder):
    found = {}
    for r in read_table(spark, folder, "projects").collect():
        if r.project_url:
            old = found.get(r.project_url)
            if old is None or (r.download_date, r.id) > (old.download_date, old.id):
                found[r.project_url] = r
    return found


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_related_datasets_keep_most_of_the_exact_scores(spark, tables, request):
    folder = request.getfixturevalue(tables)
    texts = {u: words(f"{r.title} {r.description}") for u, r in latest_projects(spark, folder).items()}
    having = Counter(w for t in texts.values() for w in set(t))
    column = {w: k for k, w in enumerate(having)}
    urls = {u: k for k, u in enumerate(texts)}
    table = np.zeros((len(urls), len(column)))
    for u, t in texts.items():
        for w, n in Counter(t).items():
            table[urls[u], column[w]] = n * math.log(len(texts) / having[w])
    norm = np.linalg.norm(table, axis=1, keepdims=True)
    scores = (table / np.where(norm > 0, norm, 1)) @ (table / np.where(norm > 0, norm, 1)).T
    np.fill_diagonal(scores, 0)
    rows = jobs.related_datasets(spark, folder).collect()
    assert all(abs(scores[urls[r.project_url], urls[r.related_url]] - r.score) < 1e-9 for r in rows)
    assert len({(r.project_url, r.related_url) for r in rows}) == len(rows) and all(r.project_url != r.related_url for r in rows)
    assert max(Counter(r.project_url for r in rows).values()) <= 5
    assert sum(r.score for r in rows) >= 0.95 * np.sort(scores, 1)[:, -5:].sum()


def test_suggested_terms_equal_plain_counts(spark, sf01):
    rows = latest_projects(spark, sf01).values()
    a = sum(r.type == "QDA_PROJECT" for r in rows)
    b = len(rows) - a
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        phrases = {" ".join(w[i : i + n]) for w in (words(r.title), words(r.description)) for n in (1, 2, 3) for i in range(len(w) - n + 1)}
        for p in phrases:
            counts[p][r.type != "QDA_PROJECT"] += 1
    used = {" ".join(words(r.query_string)) for r in read_table(spark, sf01, "projects").collect()}
    scored = {}
    for p, (x, y) in counts.items():
        if x >= 5 and x * b > y * a and p not in used:
            share = (x + y) / (a + b)
            pairs = [(x, a * share), (y, b * share), (a - x, a * (1 - share)), (b - y, b * (1 - share))]
            scored[p] = (x, y, 2 * sum(o * math.log(o / e) for o, e in pairs if o))
    found = search_term_suggestions(read_table(spark, sf01, "projects"), 1 << 30).collect()
    assert {r.phrase: (r.n_qda, r.n_other) for r in found} == {p: s[:2] for p, s in scored.items()}
    assert all(abs(r.score - scored[r.phrase][2]) < 1e-6 for r in found)
    top = jobs.search_term_suggestions(spark, sf01, 10).collect()
    assert [r.phrase for r in top] == [r.phrase for r in found[:10]]


def plain_reliability(votes):
    """Expectation-maximisation dataset by dataset."""
    labels = sorted({x for v in votes.values() for x in v.values()})
    given = Counter(r for v in votes.values() for r in v)
    chance = {u: {x: list(v.values()).count(x) / len(v) for x in labels} for u, v in votes.items()}
    before = None
    while True:
        errors = {r: (1 + sum(1 - chance[u][v[r]] for u, v in votes.items() if r in v)) / (2 + n) for r, n in given.items()}
        if before and max(abs(errors[r] - before[r]) for r in given) <= 1e-7:
            return errors, chance
        before = errors
        often = {x: sum(c[x] for c in chance.values()) / len(chance) for x in labels}
        for u, v in votes.items():
            odds = {x: often[x] * math.prod((1 - errors[r]) if y == x else errors[r] / (len(labels) - 1) for r, y in v.items()) for x in labels}
            chance[u] = {x: o / sum(odds.values()) for x, o in odds.items()}


@pytest.mark.parametrize("few", [True, False])
def test_error_rates_of_reviewers(spark, monkeypatch, few):
    monkeypatch.setattr(reliability, "LOCAL_PATTERNS", 50_000 if few else 0)
    rng = np.random.default_rng(8)
    planted, rows, votes = {"ann": 0.05, "ben": 0.3, "cy": 0.1, "di": 0.1}, [], defaultdict(dict)
    for d in range(400):
        truth = int(rng.integers(4))
        for r, e in planted.items():
            label = truth if rng.random() > e else (truth + int(rng.integers(1, 4))) % 4
            votes[f"u{d}"][r] = f"0{label}"
            rows.append({"project_url": f"u{d}", "reviewer": r, "division_code": f" {label}", "reviewed_at": datetime(2024, 1, 1)})
    rows = [r | {"review_id": k} for k, r in enumerate(rows)]
    rates, truths = reliability.reviewer_reliability(frame(spark, "reviewed_classes", rows + rows[:9]))
    errors, chance = plain_reliability(votes)
    found = {r.reviewer: r for r in rates.collect()}
    assert all(found[r].n_labels == 400 and abs(found[r].error_rate - errors[r]) < 1e-6 for r in planted)
    assert all(abs(found[r].error_rate - e) < 0.06 for r, e in planted.items())
    assert all(abs(chance[t.project_url][t.division_code] - t.probability) < 1e-4 for t in truths.collect())
    none = reliability.reviewer_reliability(frame(spark, "reviewed_classes", []))
    assert none[0].count() == none[1].count() == 0


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_reviews_show_what_was_there(spark, tables, request):
    folder = request.getfixturevalue(tables)
    hits = defaultdict(list)
    for h in read_table(spark, folder, "hit_records").collect():
        hits[h.project_url or None].append((h.fetched_at, h.response_seq, h.hit_pos, h.title, h.file_names))
    reviews = {r.review_id: r for r in read_table(spark, folder, "reviewed_classes").collect()}
    rows = jobs.review_as_of(spark, folder).collect()
    assert len(rows) == len(reviews)
    for r in rows:
        shown = sorted(hits[r.project_url], key=lambda h: h[:3]) if r.project_url else []
        seen = [h for h in shown if h[0] <= reviews[r.review_id].reviewed_at]
        expected = (*seen[-1], seen[-1][3:] != shown[-1][3:]) if seen else (None,) * 6
        assert (r.fetched_at, r.response_seq, r.hit_pos, r.title, r.file_names, r.outdated) == expected


def plain_rules(data, least):
    """All keyword sets with enough datasets, each compared with all its parts."""
    n_set, n_both, total = Counter(), Counter(), Counter(t for t, _ in data)
    for target, keywords in data:
        for size in range(1, len(keywords) + 1):
            for s in combinations(sorted(keywords), size):
                n_set[s] += 1
                n_both[s, target] += 1
    found = {}
    for (s, t), n in n_both.items():
        share = n / n_set[s]
        parts = [p for size in range(1, len(s)) for p in combinations(s, size)]
        if n >= least and share > 0.5 and all(n_both[p, t] / n_set[p] < share for p in parts):
            found[s, t] = (n_set[s], n, round(share * len(data) / total[t], 9))
    return found


def test_keyword_rules_equal_enumeration(spark):
    rng = np.random.default_rng(2)
    data, hits, reviews = [], [], []
    for k in range(250):
        target = f"1{rng.integers(3)}"
        keywords = {f"k{x}" for x in rng.choice(9, rng.integers(0, 6), replace=False)}
        if target == "10" and k % 2:
            keywords |= {"a", "b", "c"}
        data.append((target, keywords))
        hits.append({"project_url": f"u{k}", "response_seq": k, "hit_pos": 0, "fetched_at": datetime(2024, 1, 1), "keywords_raw": ",".join(keywords)})
        reviews.append({"review_id": k, "project_url": f"u{k}", "reviewer": "r", "division_code": target, "reviewed_at": datetime(2024, 1, 1)})
    rules = associations.keyword_division_rules(frame(spark, "hit_records", hits), frame(spark, "reviewed_classes", reviews), 3)
    rows = rules.collect()
    found = {(tuple(r.keywords), r.division_code): (r.n_set, r.n_both, round(r.lift, 9)) for r in rows}
    assert found == plain_rules(data, 3) and len(found) == len(rows) and max(len(k) for k, _ in found) > 1


def fits(a, b):
    if a[0] != b[0] or bool(a[1]) != bool(b[1]):
        return False
    return all(x == y or x == y[0] or y == x[0] for x, y in zip(a[1], b[1]))


def plain_persons(names):
    parts = {n: identities.name_parts(n) for n in names}
    group = {n: {n} for n in names}
    for a, b in combinations(names, 2):
        if fits(parts[a], parts[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    person = {}
    for n in names:
        one = all(fits(parts[a], parts[b]) for a, b in combinations(group[n], 2))
        person[n] = min(m for m in group[n] if one or parts[m] == parts[n])
    return person


def test_name_parts():
    assert identities.name_parts("Müller-Lüdenscheidt, José  M.") == ("mullerludenscheidt", ["jose", "m"])
    assert identities.name_parts("  Ada B. Lovelace C ") == ("lovelace", ["ada", "b", "c"])
    assert identities.name_parts("X. Y.") == ("", ["x", "y"]) and identities.name_parts(", J") == ("", ["j"])


def test_spellings_of_a_person_share_an_identity(spark, odd):
    # Made-up names with initials, accents, swapped order and conflicts.
    names = ["Doe, Jane", "J. Doe", "jane doe", "Doe, J. P.", "Roe, Jane", "J. Roe", "John Roe", "Roe, J", "Poe", "Poe, A.", "POE",
             "Foe, A. B.", "Foe, A. C.", "Foe, Al", "Foe, A. Bo", "", "X.", "É. Zola", "Zola, Émile", "Zola, E. Bo", "Zola, E. Bi"]
    rows = [{"id": k, "project_id": k // 2, "name": n} for k, n in enumerate([*names, *names, None])]
    found = identities.creator_identities(frame(spark, "person_role", rows)).collect()
    expected = plain_persons(names)
    assert {r.name: r.person for r in found} == expected
    assert all(r.n_names == sum(p == r.person for p in expected.values()) for r in found)
    held = defaultdict(set)
    for r in rows[:-1]:
        held[expected[r["name"]]].add(r["project_id"])
    assert all(r.n_projects == len(held[r.person]) for r in found)
    stored = sorted({r.name for r in read_table(spark, odd, "person_role").collect() if r.name is not None})
    assert {r.name: r.person for r in jobs.creator_identities(spark, odd).collect()} == plain_persons(stored)


def plain_outages(rows):
    found = []
    for site in {r[0] for r in rows}:
        run = None
        for _, at, seq, outcome in sorted(r for r in rows if r[0] == site):
            if outcome in ("http_error", "bot_challenge"):
                run = run or [site, seq, at, None, 0, 0]
                run[4] += 1
                run[5] += outcome == "bot_challenge"
            elif run:
                found.append((*run[:3], at, *run[4:]))
                run = None
        found += [tuple(run)] if run else []
    return set(found)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_outages_equal_a_walk_through_all_responses(spark, tables, request):
    folder = request.getfixturevalue(tables)
    outcome = dict(map(tuple, jobs.response_triage(spark, folder).collect()))
    rows = [(r.repository_name, r.fetched_at, r.response_seq, outcome[r.response_seq]) for r in read_table(spark, folder, "responses").collect()]
    found = jobs.outage_episodes(spark, folder).collect()
    assert {tuple(r) for r in found} == plain_outages(rows) and found


def plain_periods(y, shortest):
    """The cheapest of all splits, fewest periods first."""
    penalty = 3 * math.log(len(y)) * np.mean(np.diff(y) ** 2) / 2
    best = None
    for splits in range(len(y) // shortest):
        for cuts in combinations(range(shortest, len(y) - shortest + 1), splits):
            edges = [0, *cuts, len(y)]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((y[a:z] - y[a:z].mean()) ** 2).sum() for a, z in zip(edges, edges[1:])) + penalty * splits
                if best is None or cost < best[0] - 1e-6:
                    best = (cost, [(a, z - 1) for a, z in zip(edges, edges[1:])])
    return best[1]


def test_periods_cover_all_days_once(spark, odd):
    days = defaultdict(set)
    for h in read_table(spark, odd, "hit_records").collect():
        days[h.repository_name].add(h.fetched_at.date())
    rows = jobs.harvest_volume_breaks(spark, odd).orderBy("repository_name", "period_start").collect()
    for site, seen in days.items():
        own = [r for r in rows if r.repository_name == site]
        assert own[0].period_start == min(seen) and own[-1].period_end == max(seen)
        assert all(a.period_end + timedelta(days=1) == b.period_start for a, b in zip(own, own[1:]))


# -- streams -------------------------------------------------------------------------


def in_files(spark, folder, target, n=3):
    """Adds the responses file by file; each file holds rows from the whole time."""
    rows = read_table(spark, folder, "responses")

    def add(k):
        rows.filter(F.col("response_seq") % n == n - 1 - k).coalesce(1).write.mode("append").parquet(target)

    return add


def test_listing_delays_in_any_order_of_arrival(spark, sf01, scratch_dir):
    expected = {tuple(r) for r in jobs.listing_delays_stream(spark, sf01).collect()}
    add = in_files(spark, sf01, f"{scratch_dir}/in")
    for k in range(3):
        add(k)
        stream = read_stream(spark, f"{scratch_dir}/in", TABLES["responses"], max_files=1)
        requests.listing_delays_stream(stream, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
    found = [tuple(r) for r in requests.listing_delays(spark, f"{scratch_dir}/store").collect()]
    assert set(found) == expected and len(found) == len(expected)
    asked = {r.response_seq: r for r in read_table(spark, sf01, "responses").collect()}
    for seq, _, site, key, listed, wait in found:
        if listed is not None:
            assert wait == pytest.approx(max((listed - asked[seq].fetched_at).total_seconds(), 0))
            assert any(r.fetched_at == listed and r.listing_key == key and r.repository_name == site for r in asked.values())
        else:
            assert wait is None


def plain_schedule(rows):
    groups = defaultdict(list)
    for r in rows:
        if r.kind == "search" or (r.kind == "listing" and r.listing_key):
            key = (r.query_string, r.page) if r.kind == "search" else (r.listing_key,)
            groups[(r.kind, r.repository_name, *key)].append(r)
    found = set()
    for tries in groups.values():
        tries.sort(key=lambda r: (r.fetched_at, r.response_seq))
        n = 0
        for r, following in zip(tries, [*tries[1:], None]):
            if r.status is not None and r.status != 429:
                n = 0
                continue
            n = n % 3 + 1
            due = None if n == 3 else r.fetched_at + timedelta(seconds=60 if r.status == 429 else n)
            found.add((r.response_seq, n, due, following and following.response_seq))
    return found


def test_retry_schedule_in_any_order_of_arrival(spark, sf01, scratch_dir):
    expected = plain_schedule(read_table(spark, sf01, "responses").collect())
    assert {tuple(r) for r in jobs.retry_schedule_stream(spark, sf01).collect()} == expected
    add = in_files(spark, sf01, f"{scratch_dir}/in")
    for k in range(3):
        add(k)
        stream = read_stream(spark, f"{scratch_dir}/in", TABLES["responses"], max_files=1)
        requests.retry_schedule_stream(stream, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
    assert {tuple(r) for r in requests.retry_schedule_result(spark, f"{scratch_dir}/store").collect()} == expected


def test_due_retries_are_handed_over_once(spark, scratch_dir):
    # Made-up responses: term "a" fails twice and then answers, term "b" must wait a minute.
    at = datetime(2024, 3, 1)
    blank = {"kind": "search", "repository_name": "r", "dialect": "zenodo", "repository_id": 1, "repository_url": "u"}
    batches = [
        [("a", None, 0), ("b", 429, 0), ("c", 200, 30)],
        [("c", 200, 31)],
        [("a", None, 32), ("c", 200, 40)],
        [("a", 200, 41), ("c", 200, 90)],
    ]
    handed, seq = [], 0
    for rows in batches:
        rows = [blank | {"query_string": q, "status": s, "fetched_at": at + timedelta(seconds=t)} for q, s, t in rows]
        rows = [r | {"response_seq": seq + k} for k, r in enumerate(rows)]
        seq += len(rows)
        frame(spark, "responses", rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = read_stream(spark, f"{scratch_dir}/in", TABLES["responses"])
        requests.retry_schedule_stream(stream, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
        due = spark.read.schema("response_seq long, batch_id long").parquet(f"{scratch_dir}/store/due").collect()
        handed.append(sorted(r.response_seq for r in due))
    assert handed == [[0], [0], [0, 4], [0, 1, 4]]
