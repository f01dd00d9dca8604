"""Dialect adapters against a plain-Python reading of the stored responses."""

import json
import re

import pyarrow.parquet as pq
import pytest

from harvestkit import jobs

BOT = ("are you a robot", "not a robot", "making sure you're not a bot", "captcha", "altcha")


def outcome(r):
    if r["status"] is None or r["status"] != 200:
        return "http_error", None
    try:
        return "ok", json.loads(r["body"])
    except (TypeError, ValueError):
        pass
    if r["body"] and any(p in r["body"].lower() for p in BOT):
        return "bot_challenge", None
    return "bad_json", None


def s(obj, key, default, keep_null=False):
    """String field with the adapters' default rules."""
    if not isinstance(obj, dict) or key not in obj:
        return default
    v = obj[key]
    if v is None:
        return None if keep_null else default
    return v if isinstance(v, str) else default


def lst(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    return v if isinstance(v, list) else None


def zenodo(r, doc):
    out = []
    hits = (doc.get("hits") or {}).get("hits") if isinstance(doc, dict) and isinstance(doc.get("hits"), dict) else None
    for pos, h in enumerate(hits if isinstance(hits, list) else []):
        m = h.get("metadata") if isinstance(h, dict) else None
        m = m if isinstance(m, dict) else {}
        lic = m.get("license")
        first = lic[0] if isinstance(lic, list) and lic else lic
        if isinstance(first, dict):
            if "id" not in first:
                license_ = "CC-BY"
            elif first["id"] is None or first["id"] == "":
                license_ = "unknown"
            else:
                license_ = first["id"] if isinstance(first["id"], str) else "CC-BY"
        else:
            license_ = "CC-BY"
        doi = s(m, "doi", "")
        kw = lst(m, "keywords")
        rid = h.get("id") if isinstance(h, dict) else None
        out.append(((r["response_seq"], pos), {
            "title": s(m, "title", "Untitled"),
            "description": re.sub(r"<[^>]+>", "", s(m, "description", "")),
            "project_url": r["repository_url"] + "record/" + ("" if rid is None else str(rid)),
            "doi": doi, "upload_date": s(m, "publication_date", "", True), "language": s(m, "language", "en", True),
            "license": license_, "keywords_raw": ", ".join(str(k) for k in kw if k is not None) if kw is not None else "",
            "creators": [(s(c, "name", "Unknown", True), "AUTHOR") for c in (lst(m, "creators") or [])],
        }))
    return out


def dataverse(r, doc):
    out = []
    data = doc.get("data") if isinstance(doc, dict) else None
    items = lst(data, "items") if isinstance(data, dict) else None
    for pos, it in enumerate(items or []):
        it = it if isinstance(it, dict) else {}
        doi = s(it, "global_id", "")
        authors = lst(it, "authors")
        if authors:
            a = authors[0]
            name = a if isinstance(a, str) else (None if a is None else "Unknown")
        else:
            name = "Unknown"
        lic = it.get("license", "CC-BY")
        lic = "unknown" if lic is None or lic == "" else (lic if isinstance(lic, str) else "CC-BY")
        subjects = lst(it, "subjects")
        out.append(((r["response_seq"], pos), {
            "title": s(it, "name", "Untitled"), "description": s(it, "description", ""),
            "project_url": s(it, "url", "", True), "doi": doi, "upload_date": s(it, "published_at", "")[:10],
            "language": "en", "license": lic,
            "keywords_raw": ", ".join(str(k) for k in subjects if k is not None) if subjects is not None else "",
            "creators": [(name, "AUTHOR")],
        }))
    return out


def github(r, doc):
    out = []
    for pos, it in enumerate(lst(doc, "items") or []):
        it = it if isinstance(it, dict) else {}
        title, desc = s(it, "name", ""), s(it, "description", "")
        owner = it.get("owner") if isinstance(it.get("owner"), dict) else {}
        spdx = s(it.get("license") if isinstance(it.get("license"), dict) else None, "spdx_id", "")
        lang = s(it, "language", "")
        topics = lst(it, "topics")
        out.append(((r["response_seq"], pos), {
            "title": title, "description": desc, "project_url": s(it, "html_url", "", True), "doi": "",
            "upload_date": s(it, "updated_at", "")[:10], "language": lang or "unknown",
            "license": "unknown" if spdx in ("NOASSERTION", "none", "") else spdx,
            "keywords_raw": ", ".join(str(t) for t in topics if t is not None) if topics else r["query_string"],
            "creators": [(s(owner, "login", "Unknown", True) if owner else "Unknown", "AUTHOR")],
        }))
    return out


def expected(folder):
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    out = {"zenodo": {}, "dataverse": {}, "github": {}}
    for r in rows:
        if r["kind"] != "search":
            continue
        o, doc = outcome(r)
        if o != "ok":
            continue
        fn = {"zenodo": lambda: zenodo(r, doc), "dataverse": lambda: dataverse(r, doc),
              "github": lambda: github(r, doc)}[r["dialect"]]
        out[r["dialect"]].update(dict(fn()))
    return out


FIELDS = ["title", "description", "project_url", "doi", "upload_date", "language", "license", "keywords_raw"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("dialect", ["zenodo", "dataverse", "github"])
def test_adapter_matches_python(spark, data_dir, folder, dialect):
    base = f"{data_dir}/{folder}"
    want = expected(base)[dialect]
    got_df = getattr(jobs, f"{dialect}_records")(spark, base)
    got = {}
    for r in got_df.collect():
        rec = {f: r[f] for f in FIELDS}
        rec["creators"] = [(c["name"], c["role"]) for c in r["creators"]]
        got[(r["response_seq"], r["hit_pos"])] = rec
    assert set(got) == set(want)
    for key in sorted(want):
        assert got[key] == want[key], key
