"""The catalog load on a small feed, with every expected row worked out by hand."""

from datetime import datetime

from harvestkit import jobs
from harvestkit.plans import catalog as plans
from harvestkit.schemas import RECORDS

FEED = [
    # (response, position, title, description, keywords, files, creators)
    (4, 1, "Hospital school", "", "Nursing ; ;open  Data", ["notes.PDF", "run.qdpx"], [("Ada", "AUTHOR"), (None, None)]),
    (4, 0, "Ærø Ü", None, None, [], None),
    (2, 7, "T" * 600, "climate " * 200, "a|a", ["x.tar.gz", "README"], []),
]
FETCHED = datetime(2024, 3, 10, 2, 30, 5, 999_999)


def _hits(spark):
    rows = []
    for seq, pos, title, description, keywords, files, creators in [*FEED, FEED[0]]:
        row = dict.fromkeys(RECORDS.fieldNames())
        row |= {"response_seq": seq, "hit_pos": pos, "title": title, "description": description}
        row |= {"keywords_raw": keywords, "file_names": files, "creators": creators, "fetched_at": FETCHED}
        row |= {"repository_id": 6, "repository_name": "r", "repository_url": "u", "query_string": "q"}
        rows.append(tuple(row[f] for f in RECORDS.fieldNames()))
    return spark.createDataFrame(rows, RECORDS)


def test_catalog_load_by_hand(spark):
    divisions = spark.createDataFrame(
        [("85", "P", "Teaching"), ("86", "Q", "Care"), ("38", "E", "Waste")],
        "division_code string, section string, division_name string",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tables = {n: t.orderBy("id").collect() for n, t in plans.build_catalog(_hits(spark), divisions).items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    projects = tables["projects"]
    assert [(p.id, p.type, p.primary_class, p.secondary_class) for p in projects] == [
        (1, "OTHER_PROJECT", "Sec E / Div 38 - Waste", None),
        (2, "NOT_A_PROJECT", "Div 82 - Unknown", None),
        (3, "QDA_PROJECT", "Sec P / Div 85 - Teaching", "Sec Q / Div 86 - Care"),
    ]
    assert [p.download_project_folder for p in projects] == [
        "project_6_tttttttttttttttttttttttttttttt", "project_6__r___", "project_6_hospital_school",
    ]
    assert (len(projects[0].title), len(projects[0].description)) == (500, 1000)
    # A time that New York skipped in that night stays as it was stored.
    assert {p.download_date for p in projects} == {datetime(2024, 3, 10, 2, 30, 5)}
    assert [(f.project_id, f.file_name, f["class"], f.file_type) for f in tables["project_files"]] == [
        (1, "x.tar.gz", "ADDITIONAL_DATA", "gz"), (1, "README", "ADDITIONAL_DATA", "unknown"),
        (3, "notes.PDF", "PRIMARY_DATA", "pdf"), (3, "run.qdpx", "ANALYSIS_DATA", "qdpx"),
    ]
    assert [(k.id, k.project_id, k.keyword) for k in tables["project_keywords"]] == [
        (1, 1, "a"), (2, 1, "a"), (3, 3, "nursing"), (4, 3, "open-data"),
    ]
    assert [(p.project_id, p.name) for p in tables["person_role"]] == [(3, "Ada"), (3, None)]
    assert [(x.project_id, x.license) for x in tables["project_licenses"]] == [(1, "unknown"), (2, "unknown"), (3, "unknown")]


def test_stored_catalog_equals_the_child_queries(spark, odd):
    stored = jobs.catalog_build(spark, odd)
    types = {(r.response_seq, r.hit_pos): r.type for r in jobs.project_types(spark, odd).collect()}
    assert [r.type for r in stored.orderBy("id").collect()] == [types[k] for k in sorted(types)]
