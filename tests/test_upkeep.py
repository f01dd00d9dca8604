"""Planning the next harvest, dataset history, archive records and reclassification."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestkit import jobs
from harvestkit.plans import curation, planning
from harvestkit.plans.history import OBSERVED, merge_history
from harvestkit.plans.incremental import appended_projects
from harvestkit.schemas import RECORDS, RESPONSES
from harvestkit.sources.tables import read_table
from harvestkit.streaming.common import read_stream
from harvestkit.streaming.jobs import catalog_refresh_stream


def _frame(spark, schema, rows):
    blank = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], schema)


def test_license_spellings_share_one_identifier(spark):
    want = {
        "cc-by-4.0": "cc-by", "CC BY 4.0": "cc-by", "CC-BY": "cc-by", "CC0 1.0": "cc0", "GPL-3.0": "gpl-3.0",
        "cc by__sa-4": "cc-by-sa", "cc": "cc", "cc-4.0.1": "cc-4.0.1", " -_ ": "unknown", "": "unknown", "4.0": "4.0",
    }
    rows = spark.createDataFrame([(k,) for k in want], "l string").select("l", curation.license_id(F.col("l")).alias("i"))
    assert dict(map(tuple, rows.collect())) == want


def test_license_counts_cover_all_rows(spark, odd):
    rows = jobs.license_normalisation(spark, odd).collect()
    assert len({r.license for r in rows}) == len(rows)
    assert sum(r.n_stored for r in rows) == read_table(spark, odd, "project_licenses").count()
    records = jobs.source_records_union(spark, odd)
    assert sum(r.n_harvested for r in rows) == records.filter("license IS NOT NULL").count()


def test_refetch_plan(spark):
    at = datetime(2024, 5, 1)
    found = '{"data":{"items":[{"global_id":"doi:1"},{"global_id":"doi:2"},{"global_id":7},{"global_id":""}]}}'
    search = {"dialect": "dataverse", "kind": "search", "repository_name": "r", "status": 200, "body": found, "fetched_at": at}
    listing = search | {"kind": "listing", "body": "{}"}
    later = at + timedelta(hours=1)
    rows = [
        search | {"query_string": "a", "page": 1},
        search | {"query_string": "a", "page": 1, "status": 500, "fetched_at": later},
        search | {"query_string": None, "page": None, "status": None},
        search | {"query_string": "b", "page": 1, "status": 500},
        search | {"query_string": "b", "page": 1},
        listing | {"listing_key": "doi:1", "body": "{} {}"},
        listing | {"listing_key": "", "status": 500},
        listing | {"listing_key": None, "status": 500},
        {"dialect": "github", "kind": "search", "repository_name": "g", "query_string": "a", "status": 200, "fetched_at": at,
         "body": '{"items":[{"name":"n","owner":{"login":"o"}},{"name":"n","owner":{}},{"name":null,"owner":{"login":"o"}}]}'},
    ]
    responses = _frame(spark, RESPONSES, [r | {"response_seq": i} for i, r in enumerate(rows)])
    got = {tuple(r) for r in planning.refetch_plan(responses).collect()}
    assert got == {
        ("search", "r", "a", 1, None, 2, "http_error", later),
        ("search", "r", None, None, None, 1, "http_error", at),
        ("listing", "r", None, None, "doi:1", 1, "bad_json", at),
        ("listing", "r", None, None, "doi:2", 0, None, None),
        ("listing", "g", None, None, "o/n", 0, None, None),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_search_terms_in_order_of_gain(spark, seed):
    rng = random.Random(seed)
    found = [(r, t, f"u{rng.randrange(25)}") for r in "xy" for t in "abcdefg" for _ in range(rng.randrange(1, 12))]
    found += [("x", "none", None), ("x", "none", ""), ("z", "b", None), ("z", "a", "")]
    hits = spark.createDataFrame(found * 2, "repository_name string, query_string string, project_url string")
    got = {(r.repository_name, r.term_rank): (r.query_string, r.n_datasets, r.n_new, r.covered) for r in planning.search_term_plan(hits).collect()}
    want = {}
    for repo in "xyz":
        sets = {}
        for r, t, u in found:
            if r == repo:
                sets.setdefault(t, set()).update({u} - {None, ""})
        total, have, left = len(set().union(*sets.values())), set(), dict(sets)
        while left:
            best = max(sorted(left), key=lambda t: len(left[t] - have))
            gain = len(left.pop(best) - have)
            have |= sets[best]
            want[repo, len(sets) - len(left)] = (best, len(sets[best]), gain, pytest.approx(len(have) / total) if total else None)
    assert got == want


def test_history_is_the_same_in_any_batches(spark, scratch_dir):
    rng = random.Random(3)
    rows = [
        {"repository_name": "r", "project_url": rng.choice(["a", "b", "", None]), "response_seq": i, "hit_pos": 0,
         "fetched_at": datetime(2024, 1, 1) + timedelta(minutes=20 * rng.randrange(60)), "title": rng.choice(["t", "t", None]),
         "doi": "d", "file_names": rng.choice([["f", None], None])}
        for i in range(80)
    ]
    want = []
    for url in "ab":
        runs = []
        for r in sorted((r for r in rows if r["project_url"] == url), key=lambda r: (r["fetched_at"], r["response_seq"])):
            state = (r["title"], r["file_names"])
            if not runs or runs[-1][1] != state:
                runs.append([r["fetched_at"], state, 0])
            runs[-1][2] += 1
        ends = [r[0] for r in runs[1:]] + [None]
        want += [(url, i + 1, start, end, *state, n) for i, ((start, state, n), end) in enumerate(zip(runs, ends))]
    for name, parts in {"one": [rows], "two": [rows[40:] + rows[:5], rows[:50], rows[:50]]}.items():
        for part in parts:
            history = merge_history(spark, _frame(spark, RECORDS, part + part[:3]), f"{scratch_dir}/{name}")
        cols = ["project_url", "version_no", "valid_from", "valid_to", "title", "file_names", "n_hits"]
        assert [tuple(r) for r in history.orderBy("project_url", "version_no").select(*cols).collect()] == want


def test_history_ends_with_the_latest_versions(spark, odd):
    history = jobs.dataset_history(spark, odd)
    latest = jobs.latest_dataset_versions(spark, odd)
    shown = ["repository_name", "project_url", "title", "doi", "license", "file_names"]
    last = history.filter("valid_to IS NULL").select(*shown).collect()
    assert sorted(last, key=str) == sorted(latest.select(*shown).collect(), key=str)
    assert history.agg(F.sum("n_hits")).first() == latest.agg(F.sum("n_fetches")).first()
    assert OBSERVED.fieldNames()[:2] == shown[:2]


def test_archive_records(spark, odd, scratch_dir):
    projects = {p["id"]: p for p in pq.read_table(f"{odd}/projects.parquet").to_pylist()}
    group = {i: i for i in projects}
    changed = True
    while changed:
        changed = False
        for field in ("doi", "project_url"):
            least = {}
            for i, p in projects.items():
                if p[field]:
                    least[p[field]] = min(group[i], least.get(p[field], group[i]))
            for i, p in projects.items():
                if p[field] and least[p[field]] < group[i]:
                    group[i], changed = least[p[field]], True
    files = {}
    for f in pq.read_table(f"{odd}/project_files.parquet").to_pylist():
        if f["project_id"] in group:
            files.setdefault(group[f["project_id"]], set()).add(f["file_name"])
    for _ in range(2):
        got = {r.dataset_id: r for r in jobs.archive_export(spark, odd, f"{scratch_dir}/archive").collect()}
    assert set(got) == set(group.values())
    for d, r in got.items():
        members = [i for i in group if group[i] == d]
        last = projects[max(members, key=lambda i: (projects[i]["download_date"], i))]
        assert (r.n_projects, r.title, r.doi) == (len(members), last["title"], last["doi"])
        assert r.files == sorted(files.get(d, ()), key=lambda n: n.encode())
        assert None not in (r.licenses, r.keywords, r.people)


def test_reclassifying_twice_changes_nothing(spark, odd, scratch_dir):
    import shutil

    from harvestkit.sources.catalog_io import latest_version

    first = jobs.catalog_reclassify(spark, odd, f"{scratch_dir}/new")
    assert first.count() == read_table(spark, odd, "projects").count()
    for name in ("project_files", "project_keywords", "divisions"):
        shutil.copy(f"{odd}/{name}.parquet", scratch_dir)
    shutil.copytree(f"{latest_version(spark, f'{scratch_dir}/new')}/projects", f"{scratch_dir}/projects.parquet")
    assert jobs.catalog_reclassify(spark, scratch_dir).filter("changed").count() == 0


def test_reclassified_loads_agree_with_the_load_itself(spark, sf001):
    from harvestkit.plans.catalog import build_catalog

    divisions = read_table(spark, sf001, "divisions")
    hits = read_table(spark, sf001, "hit_records").filter("length(title) <= 500 AND length(description) <= 1000")
    built = build_catalog(hits, divisions)
    again = curation.reclassified(built["projects"], built["project_files"], built["project_keywords"], divisions)
    assert again.count() > 0 and again.filter("changed").count() == 0


def test_streamed_hits_keep_their_ids(spark, sf001, scratch_dir):
    tables = ("projects", "project_licenses", "project_files", "project_keywords", "person_role")
    stored = {n: read_table(spark, sf001, n) for n in tables}
    divisions, hits = read_table(spark, sf001, "divisions"), read_table(spark, sf001, "hit_records")
    seen = {}
    for part in ("response_seq % 3 = 2", "response_seq % 3 > 0", "true"):
        hits.filter(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        feed = read_stream(spark, f"{scratch_dir}/in", RECORDS)
        catalog_refresh_stream(feed, stored, divisions, f"{scratch_dir}/cat", f"{scratch_dir}/ck")
        now = {(r.response_seq, r.hit_pos): r.id for r in appended_projects(spark, f"{scratch_dir}/cat").collect()}
        assert seen.items() <= now.items()
        seen = now
    assert len(seen) == len(set(seen.values())) == hits.select("response_seq", "hit_pos").distinct().count()
    assert not set(seen.values()) & {r.id for r in stored["projects"].select("id").collect()}
