"""Response triage, the three dialect adapters and the harvest, on hand-made
response bodies (made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from harvestkit.plans.harvest import harvest_catalog, harvest_counts
from harvestkit.schemas import RECORDS, RESPONSES
from harvestkit.sources.adapters import (
    attach_listed_files,
    dataverse_records,
    github_records,
    listing_coverage,
    zenodo_records,
)
from harvestkit.sources.responses import response_triage, triage_responses

T0 = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)

ZENODO = {"hits": {"hits": [
    {"id": 7, "files": [{"key": "s.qdpx"}, {"key": "n.pdf"}],
     "metadata": {"title": "Field survey", "description": "<p>Nursing <b>staff</b></p>",
                  "doi": "10.5281/zenodo.7", "publication_date": "2021", "license": {"id": "cc-by-4.0"},
                  "keywords": ["Grounded Theory", "a;b"], "creators": [{"name": "Doe, J."}, {}]}},
    {"id": 8, "metadata": {"doi": "10.5281/zenodo.8", "license": "mit"}}]}}
DATAVERSE = {"data": {"items": [
    {"name": "Fjord crops", "description": None, "url": "https://example.org/d/1",
     "published_at": "2020-03-04T05:06:07Z", "global_id": "doi:10.1/X",
     "subjects": ["Arts and Humanities"], "authors": ["A", "B"]}]}}
DV_LISTING = {"data": {"latestVersion": {"files": [{"dataFile": {"filename": "t.CSV"}}, {"dataFile": {}}]}}}
GITHUB = {"items": [
    {"name": "tool", "description": "CSV and PDF export", "html_url": "https://example.org/o/tool",
     "language": "Python", "updated_at": "2024-01-02T00:00:00Z",
     "license": {"spdx_id": "NOASSERTION"}, "topics": [], "owner": {"login": "o"}}]}
GH_LISTING = [{"name": "p.qdpx", "type": "file"}, {"name": "src", "type": "dir"}]


def _resp(seq, dialect, kind, rid, name, body, status=200, query=None, key=None):
    return (seq, dialect, kind, rid, name, f"https://{name}.example/", query, 1 if kind == "search" else None,
            key, status, body if isinstance(body, (str, type(None))) else json.dumps(body), T0)


def _responses(spark, with_github_listing=False):
    rows = [
        _resp(1, "zenodo", "search", 1, "zen", ZENODO, query="survey"),
        _resp(2, "dataverse", "search", 6, "dv", DATAVERSE, query="crops"),
        _resp(3, "dataverse", "listing", 6, "dv", DV_LISTING, key="doi:10.1/X"),
        _resp(4, "github", "search", 7, "gh", GITHUB, query="refi-qda"),
        _resp(5, "dataverse", "search", 6, "dv", {"data": {"items": []}}, status=503, query="empty"),
    ]
    if with_github_listing:
        rows.append(_resp(6, "github", "listing", 7, "gh", GH_LISTING, key="o/tool"))
    return spark.createDataFrame(rows, RESPONSES)


def test_triage_cases(spark):
    rows = [
        _resp(1, "zenodo", "search", 1, "z", "{}", status=503),
        _resp(2, "zenodo", "search", 1, "z", "<html>ALTCHA</html>"),
        _resp(3, "zenodo", "search", 1, "z", '{"hits":'),
        _resp(4, "zenodo", "search", 1, "z", '{"title": "captcha study"}'),
        _resp(5, "zenodo", "search", 1, "z", None),
        _resp(6, "zenodo", "search", 1, "z", ""),
        _resp(7, "zenodo", "search", 1, "z", "{}", status=None),
        _resp(8, "zenodo", "search", 1, "z", '{"a": 1, "a": 2}'),
        _resp(9, "zenodo", "search", 1, "z", '{"a": 1} x'),
    ]
    got = {r[0]: r[1] for r in response_triage(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {1: "http_error", 2: "bot_challenge", 3: "bad_json", 4: "ok", 5: "bad_json", 6: "bad_json",
                   7: "http_error", 8: "ok", 9: "bad_json"}


def test_zenodo_fields(spark):
    recs = {r["hit_pos"]: r for r in zenodo_records(triage_responses(_responses(spark))).collect()}
    a, b = recs[0], recs[1]
    assert (a.title, a.description, a.doi, a.upload_date, a.license) == (
        "Field survey", "Nursing staff", "10.5281/zenodo.7", "2021", "cc-by-4.0")
    assert a.project_url == "https://zen.example/record/7"
    assert a.keywords_raw == "Grounded Theory, a;b"
    assert a.file_names == ["s.qdpx", "n.pdf"]
    assert [(c.name, c.role) for c in a.creators] == [("Doe, J.", "AUTHOR"), ("Unknown", "AUTHOR")]
    assert (b.title, b.license, b.file_names, b.upload_date, b.language) == (
        "Untitled", "CC-BY", ["zenodo.8.zip"], "", "en")


def test_dataverse_and_github_fields(spark):
    triaged = triage_responses(_responses(spark))
    d = dataverse_records(triaged).first()
    assert (d.title, d.description, d.doi, d.upload_date, d.license, d.keywords_raw) == (
        "Fjord crops", "", "doi:10.1/X", "2020-03-04", "CC-BY", "Arts and Humanities")
    assert d.file_names == ["t.CSV"] and [(c.name, c.role) for c in d.creators] == [("A", "AUTHOR")]
    g = github_records(triaged).first()
    assert (g.title, g.license, g.language, g.keywords_raw, g.upload_date, g.doi) == (
        "tool", "unknown", "Python", "refi-qda", "2024-01-02", "")
    assert g.file_names == ["data.pdf"]
    g2 = github_records(triage_responses(_responses(spark, with_github_listing=True))).first()
    assert g2.file_names == ["p.qdpx"]


def test_harvest_catalog_and_counts(spark):
    divisions = spark.createDataFrame(
        [("72", "M", "Research"), ("86", "Q", "Health"), ("01", "A", "Crops"), ("90", "R", "Arts"), ("82", "N", "Office")],
        "division_code string, section string, division_name string",
    )
    tables = harvest_catalog(_responses(spark), divisions)
    p = {r.id: r for r in tables["projects"].collect()}
    assert [p[i].title for i in (1, 2, 3, 4)] == ["Field survey", "Untitled", "Fjord crops", "tool"]
    assert [p[i].type for i in (1, 2, 3, 4)] == ["QDA_PROJECT", "OTHER_PROJECT", "QD_PROJECT", "QD_PROJECT"]
    assert (p[1].primary_class, p[1].secondary_class) == ("Sec M / Div 72 - Research", "Sec Q / Div 86 - Health")
    assert (p[2].primary_class, p[2].secondary_class) == ("Sec N / Div 82 - Office", None)
    assert (p[3].primary_class, p[3].secondary_class) == ("Sec A / Div 01 - Crops", "Sec R / Div 90 - Arts")
    assert p[1].download_date == dt.datetime(2024, 1, 1, 10, 0, 0)
    kws = tables["project_keywords"].filter("project_id = 1").orderBy("id").select("keyword").collect()
    assert [k[0] for k in kws] == ["grounded-theory", "a", "b"]
    lic = {r.project_id: r.license for r in tables["project_licenses"].collect()}
    assert lic == {1: "cc-by-4.0", 2: "CC-BY", 3: "CC-BY", 4: "unknown"}
    assert tables["quarantine"].count() == 1
    counts = {(r.level, r.repository_name, r.query_string): r.records for r in harvest_counts(triage_responses(_responses(spark))).collect()}
    assert counts[("term", "dv", "empty")] == 0
    assert counts[("repository", "dv", None)] == 1
    assert counts[("all", None, None)] == 4


def test_listing_coverage(spark):
    cov = {r.repository_name: (r.n_hits, r.n_listed, r.n_fallback)
           for r in listing_coverage(triage_responses(_responses(spark))).collect()}
    assert cov == {"dv": (1, 1, 0), "gh": (1, 0, 1)}


def test_only_one_complete_json_value_is_ok(spark):
    from pyspark.sql import functions as F

    from harvestkit.sources.responses import outcome, parsed_body

    cases = {'{"a":1}': "ok", " [1, 2]\n": "ok", "null": "ok", "7": "ok", "": "bad_json", "{} {}": "bad_json",
             '{"a":1} 5': "bad_json", '{"a":1},{"b":2}': "bad_json", '{"a":1}\n{"b":2}': "bad_json", '{"a":': "bad_json",
             "1] [2": "bad_json"}
    rows = spark.createDataFrame([(b,) for b in cases], "body string").withColumn("doc", parsed_body("body"))
    got = {r.body: r.o for r in rows.select("body", outcome(F.lit(200), F.col("body"), F.col("doc")).alias("o")).collect()}
    assert got == cases


def test_records_without_listing_are_dealt_to_many_tasks(spark):
    """Records that name no listing must not meet in one task of the join with the listings."""
    base = spark.range(2000).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORDS.fields if f.name not in ("response_seq", "repository_name", "file_names")],
        F.col("id").alias("response_seq"),
        F.lit("site").alias("repository_name"),
        F.when(F.col("id") < 10, F.lit("key")).alias("listing_key"),
        F.array(F.lit("guess.txt")).alias("fallback_files"),
    )
    listed = spark.createDataFrame([("site", "key", ["a.csv"])], "repository_name string, listing_key string, listed array<string>")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = attach_listed_files(base, listed)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        names = {(r["response_seq"] < 10, r["file_names"][0]) for r in joined.select("response_seq", "file_names").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 2000 and max(per_task) < 500
    assert names == {(True, "a.csv"), (False, "guess.txt")}
