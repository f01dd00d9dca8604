"""Feed, review and response queries against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from harvestkit import jobs
from harvestkit.sources.tables import read_table
from test_adapters_bruteforce import outcome

SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _hits(folder):
    uniq = {}
    copies = Counter()
    for h in pq.read_table(f"{folder}/hit_records.parquet").to_pylist():
        k = (h["response_seq"], h["hit_pos"])
        uniq.setdefault(k, h)
        copies[k] += 1
    return uniq, copies


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rule_hit_counts_and_fallback(spark, folder):
    chosen = {(r.response_seq, r.hit_pos): r for r in jobs.topic_classes(spark, folder).collect()}
    types = {(r.response_seq, r.hit_pos): r.type for r in jobs.project_types(spark, folder).collect()}
    rules = jobs.rule_hit_counts(spark, folder).collect()
    fallback = {(r.response_seq, r.hit_pos): r for r in jobs.fallback_class_records(spark, folder).collect()}
    # Each hit's codes come from one rule each, or from the fallback.
    n_primary, n_secondary = Counter(), Counter()
    for r in rules:
        assert r.n_primary + r.n_secondary <= r.n_fired
        n_primary[r.code] += r.n_primary
        n_secondary[r.code] += r.n_secondary
    assert +n_primary == Counter(r.primary_code for k, r in chosen.items() if k not in fallback)
    assert +n_secondary == Counter(r.secondary_code for r in chosen.values() if r.secondary_code)
    for k, r in fallback.items():
        assert (r.type, r.fallback_code, None) == (types[k], chosen[k].primary_code, chosen[k].secondary_code)


def _label(code):
    t = code.strip(SPACE)
    return "0" + t if re.fullmatch(r"[0-9]", t) else t


def test_rule_review_agreement(spark, folder):
    uniq, _ = _hits(folder)
    primary = {(r.response_seq, r.hit_pos): r.primary_code for r in jobs.topic_classes(spark, folder).collect()}
    by_url = defaultdict(list)
    for k, h in uniq.items():
        if h["project_url"] is not None:
            by_url[h["project_url"]].append(primary[k])
    reviews = {}
    for r in pq.read_table(f"{folder}/reviewed_classes.parquet").to_pylist():
        if r["division_code"] is not None:
            reviews[r["review_id"]] = (r["project_url"], _label(r["division_code"]))
    lab, pred, both = Counter(), Counter(), Counter()
    codes_seen = {lbl for _, lbl in reviews.values()}
    for url, lbl in reviews.values():
        for p in by_url.get(url, []):
            lab[lbl] += 1
            pred[p] += 1
            codes_seen.add(p)
            both[lbl] += p == lbl
    got = {r.code: (r.n_labelled, r.n_predicted, r.n_both, r.precision, r.recall)
           for r in jobs.rule_review_agreement(spark, folder).collect()}
    want = {c: (lab[c], pred[c], both[c], both[c] / pred[c] if pred[c] else None, both[c] / lab[c] if lab[c] else None)
            for c in codes_seen}
    assert got == want


def test_record_checks(spark, folder):
    uniq, copies = _hits(folder)
    got = {(r.response_seq, r.hit_pos): tuple(r)[2:] for r in jobs.record_checks(spark, folder).collect()}
    for k, h in uniq.items():
        d = h["upload_date"]
        want = (
            copies[k],
            h["title"] is None or h["title"].strip(SPACE) == "",
            not h["project_url"],
            bool(d) and re.fullmatch(r"[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?", d) is None,
            not h["file_names"],
            len(h["title"] or "") > 500 or len(h["description"] or "") > 1000,
        )
        assert got[k] == want, k


def test_response_outcomes_and_latest_listings(spark, folder):
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    out = {r["response_seq"]: outcome(r)[0] for r in rows}
    got = {r.response_seq: r.outcome for r in jobs.response_triage(spark, folder).collect()}
    assert got == out
    n = Counter((r["repository_name"], r["kind"], out[r["response_seq"]]) for r in rows)
    tot = Counter((r["repository_name"], r["kind"]) for r in rows)
    rates = {(r.repository_name, r.kind, r.outcome): (r.n, r.share) for r in jobs.response_outcome_rates(spark, folder).collect()}
    assert rates == {k: (v, v / tot[k[:2]]) for k, v in n.items()}
    best = {}
    for r in rows:
        if r["kind"] == "listing" and out[r["response_seq"]] == "ok":
            k = (r["repository_name"], r["listing_key"])
            if k not in best or (r["fetched_at"], r["response_seq"]) > (best[k]["fetched_at"], best[k]["response_seq"]):
                best[k] = r
    got_l = {(r.repository_name, r.listing_key): r.response_seq for r in jobs.latest_listings(spark, folder).collect()}
    assert got_l == {k: v["response_seq"] for k, v in best.items()}


def test_approximate_queries_within_bounds(spark, folder):
    raw = pq.read_table(f"{folder}/hit_records.parquet").to_pylist()
    uniq, _ = _hits(folder)
    urls, n_hits = defaultdict(set), Counter()
    for h in raw:
        n_hits[h["repository_name"]] += 1
        if h["project_url"]:
            urls[h["repository_name"]].add(h["project_url"])
    for r in jobs.approx_distinct_datasets(spark, folder).collect():
        assert r.n_hits == n_hits[r.repository_name]
        assert abs(r.est_datasets - len(urls[r.repository_name])) <= 0.05 * len(urls[r.repository_name])
    lengths = defaultdict(list)
    for h in uniq.values():
        if h["description"] is not None:
            lengths[h["repository_name"]].append(len(h["description"]))
    for r in jobs.approx_description_quantiles(spark, folder).collect():
        xs = sorted(lengths[r.repository_name])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = xs[max(math.ceil(q * len(xs)), 1) - 1]
            assert abs(v - exact) <= 0.05 * exact
    kw = [r["keyword"] for r in pq.read_table(f"{folder}/project_keywords.parquet").to_pylist()]
    counts = Counter(kw)
    got = {r.keyword: r.est_rows for r in jobs.approx_top_keywords(spark, folder).collect()}
    for k, c in counts.items():
        if c / len(kw) >= 0.005:
            assert k in got
    for k, est in got.items():
        assert counts[k] / len(kw) >= 0.004
        assert abs(est - counts[k]) <= 0.01 * counts[k]


def test_latest_dataset_versions(spark, folder):
    uniq, _ = _hits(folder)
    best, n = {}, Counter()
    for k, h in uniq.items():
        if not h["project_url"]:
            continue
        key = (h["repository_name"], h["project_url"])
        n[key] += 1
        order = (h["fetched_at"], h["response_seq"], h["hit_pos"])
        if key not in best or order > best[key][0]:
            best[key] = (order, h)
    got = {(r.repository_name, r.project_url): (r.response_seq, r.hit_pos, r.title, r.n_fetches)
           for r in jobs.latest_dataset_versions(spark, folder).collect()}
    assert got == {k: (v[1]["response_seq"], v[1]["hit_pos"], v[1]["title"], n[k]) for k, v in best.items()}


def test_top_classes_with_small_k(spark, folder):
    from harvestkit.plans.reports import top_classes

    projects = read_table(spark, folder, "projects")
    counts = Counter((r["repository_id"], r["primary_class"]) for r in pq.read_table(f"{folder}/projects.parquet").to_pylist())
    want = []
    for rid in sorted({k[0] for k in counts}):
        ranked = sorted(((c, n) for (r, c), n in counts.items() if r == rid), key=lambda x: (-x[1], x[0].encode("utf-8")))
        want += [(rid, i + 1, c[:98], n) for i, (c, n) in enumerate(ranked[:2])]
    got = sorted((r.repository_id, r.rank, r.label, r.n) for r in top_classes(projects, k=2).collect())
    assert got == sorted(want)
