"""Scalar expressions and the classifier on hand-made rows."""

import os

import pytest
from pyspark.sql import functions as F

from harvestkit.functions import (
    clean_keywords,
    file_extension,
    file_type,
    project_slug,
    project_type,
    short_label,
    strip_tags,
)
from harvestkit.plans.catalog import prepare_records, with_topic_codes
from harvestkit.schemas import RECORDS


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,ext",
    [("A.QDPX", ".qdpx"), ("x.tar.gz", ".gz"), (".pdf", ""), ("a.", "."), ("d.v1/readme", ""), ("data/x.csv", ".csv"),
     ("..pdf", ""), ("a..b", ".b"), ("x/.a.b", ".b")],
)
def test_file_extension_matches_splitext(spark, name, ext):
    assert _one(spark, file_extension, name) == ext
    assert os.path.splitext(name)[1].lower() == ext


def test_file_type_unknown(spark):
    assert _one(spark, file_type, "a.") == "unknown"
    assert _one(spark, file_type, ".pdf") == "unknown"
    assert _one(spark, file_type, "b.PDF") == "pdf"


def test_clean_keywords(spark):
    assert _one(spark, clean_keywords, " A  b ;;c|A\tb,") == ["a-b", "c", "a-b"]
    assert _one(spark, clean_keywords, None) == []
    assert _one(spark, clean_keywords, "Medicine, Health and Life Sciences") == ["medicine", "health-and-life-sciences"]
    # U+3000 and U+00A0 are white space too.
    assert _one(spark, clean_keywords, "　x y ") == ["x-y"]


def test_strip_tags(spark):
    assert _one(spark, strip_tags, "<p>a &amp; b</p><p>c</p>") == "a &amp; bc"
    assert _one(spark, strip_tags, "1 < 2 and 3 > 2") == "1  2"
    assert _one(spark, strip_tags, "a<>b") == "a<>b"


def test_project_slug(spark):
    df = spark.createDataFrame([(1, "Field survey"), (6, "Ærø Ü"), (7, None)], "id int, t string")
    got = [r[0] for r in df.select(project_slug("id", "t")).collect()]
    assert got == ["project_1_field_survey", "project_6__r___", "project_7_"]


def test_short_label(spark):
    assert (
        _one(spark, short_label, "Sec M / Div 72 - Scientific research and development")
        == "D72: Scientific research and deve"
    )
    assert _one(spark, short_label, "no division label here at all, really long") == "no division label here at all, r"


def _records(spark, rows):
    base = {f: None for f in RECORDS.fieldNames()}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, response_seq=i, hit_pos=0, file_names=["a.zip"])
        row.update(r)
        data.append(tuple(row[f] for f in RECORDS.fieldNames()))
    return spark.createDataFrame(data, RECORDS)


CASES = [
    ({"title": "NVivo interview survey"}, ("72", None)),
    ({"title": "Hospital school"}, ("85", "86")),
    ({"title": "Music, law and health"}, ("86", "69")),
    ({"title": "Mathematics"}, ("72", None)),
    ({"title": "Transport"}, ("93", None)),
    ({"title": "Agriculture"}, ("01", "90")),
    ({"title": "Journalism"}, ("58", "59")),
    ({"title": "Digital archive"}, ("63", "91")),
    ({"title": "x", "keywords_raw": "Social Work"}, ("88", None)),
    ({"title": "Open", "description": "data"}, ("63", None)),
    ({"title": "Open", "keywords_raw": "data"}, ("82", None)),
    ({"title": "x", "description": "open\ndata"}, ("82", None)),
    ({"title": "x", "description": "open\rdata"}, ("63", None)),
    ({"title": "x", "description": "z" * 1000 + " climate"}, ("38", None)),
    ({"title": "x", "file_names": ["a.pdf"]}, ("72", None)),
    ({"title": "x", "file_names": [".pdf"]}, ("82", None)),
    ({"title": "x", "file_names": []}, ("82", None)),
]


def test_topic_codes_cases(spark):
    df = with_topic_codes(prepare_records(_records(spark, [c[0] for c in CASES])))
    got = {r["response_seq"]: (r["primary_code"], r["secondary_code"]) for r in df.collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_project_type(spark):
    rows = [["s.qdpx", "n.pdf"], ["t.CSV"], ["a.zip", None], [], None]
    df = spark.createDataFrame([(r,) for r in rows], "f array<string>")
    got = [x[0] for x in df.select(project_type("f")).collect()]
    assert got == ["QDA_PROJECT", "QD_PROJECT", "OTHER_PROJECT", "NOT_A_PROJECT", "NOT_A_PROJECT"]
