"""Analytics over the flattened hit feed (``hit_records``).

A hit is identified by (response_seq, hit_pos); repeated deliveries are exact
copies and are removed once, by a shuffle on that key.  Per-dataset figures
(one dataset may hold a large share of all hits) use aggregates with partial
aggregation, never a window or a collected list per dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.classify import rule_fires, topic_text
from harvestkit.functions.text import UNICODE_SPACE, project_slug
from harvestkit.plans.catalog import (
    HIT_KEY,
    distinct_hits,
    file_rows,
    keyword_rows,
    license_rows,
    person_rows,
    prepare_records,
    with_catalog_ids,
    with_topic_codes,
)
from harvestkit.taxonomy import TOPIC_RULES


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


# -- per-hit derivations -----------------------------------------------------


def project_types(hits: DataFrame) -> DataFrame:
    """Project type of each distinct hit."""
    return prepare_records(distinct_hits(hits)).select(*HIT_KEY, "type")


def topic_classes(hits: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Primary and secondary division code of each distinct hit."""
    return with_topic_codes(prepare_records(distinct_hits(hits)), rules).select(
        *HIT_KEY, "primary_code", "secondary_code"
    )


def project_slugs(hits: DataFrame) -> DataFrame:
    """Folder name of each distinct hit."""
    return distinct_hits(hits).select(*HIT_KEY, project_slug("repository_id", "title").alias("slug"))


def _with_ids(hits: DataFrame) -> DataFrame:
    return with_catalog_ids(prepare_records(distinct_hits(hits)))


def catalog_licenses(hits: DataFrame) -> DataFrame:
    """License rows of the catalog load."""
    return license_rows(_with_ids(hits))


def catalog_files(hits: DataFrame) -> DataFrame:
    """File rows of the catalog load."""
    return file_rows(_with_ids(hits))


def catalog_keywords(hits: DataFrame) -> DataFrame:
    """Keyword rows of the catalog load."""
    return keyword_rows(_with_ids(hits))


def catalog_people(hits: DataFrame) -> DataFrame:
    """Person-role rows of the catalog load."""
    return person_rows(_with_ids(hits))


def fallback_class_records(hits: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Distinct hits on which no topic rule fires, with the fallback code."""
    recs = prepare_records(distinct_hits(hits))
    text = topic_text("title", "description", "keywords")
    any_fired = F.lit(False)
    for _, terms in rules:
        any_fired = any_fired | rule_fires(F.col("_text"), terms)
    return (
        recs.withColumn("_text", text)
        .filter(~any_fired)
        .select(
            *HIT_KEY,
            "title",
            "type",
            F.when(F.col("type").isin("QDA_PROJECT", "QD_PROJECT"), "72").otherwise("82").alias("fallback_code"),
        )
    )


def rule_hit_counts(hits: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Per ordered rule: hits it fires on, and hits where it is the first rule
    to give the primary or the secondary code."""
    recs = prepare_records(distinct_hits(hits)).withColumn("_text", topic_text("title", "description", "keywords"))
    fired = F.array(*[rule_fires(F.col("_text"), terms) for _, terms in rules])
    recs = recs.select(fired.alias("fired"))
    codes = [code for code, _ in rules]
    # Decider of each slot: rule i decides a slot when it fires, its code is
    # new, and the number of distinct earlier codes equals the slot index.
    aggs = []
    for i, code in enumerate(codes):
        f_i = F.col("fired")[i]
        earlier_same = F.lit(False)
        for j in range(i):
            if codes[j] == code:
                earlier_same = earlier_same | F.col("fired")[j]
        distinct_before = F.lit(0)
        seen = []
        for j in range(i):
            if codes[j] in seen or codes[j] == code:
                continue
            seen.append(codes[j])
            any_j = F.lit(False)
            for m in range(i):
                if codes[m] == codes[j]:
                    any_j = any_j | F.col("fired")[m]
            distinct_before = distinct_before + F.when(any_j, 1).otherwise(0)
        decides = f_i & ~earlier_same
        aggs += [
            F.count_if(f_i).alias(f"f{i}"),
            F.count_if(decides & (distinct_before == 0)).alias(f"p{i}"),
            F.count_if(decides & (distinct_before == 1)).alias(f"s{i}"),
        ]
    totals = recs.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("rule_order"),
            F.lit(code).alias("code"),
            F.col(f"f{i}").alias("n_fired"),
            F.col(f"p{i}").alias("n_primary"),
            F.col(f"s{i}").alias("n_secondary"),
        )
        for i, code in enumerate(codes)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def record_checks(hits: DataFrame) -> DataFrame:
    """Per distinct hit: its number of copies and data-quality flags."""
    title_blank = F.col("title").isNull() | (
        F.regexp_replace("title", f"{UNICODE_SPACE}+", "") == F.lit("")
    )
    date_ok = F.col("upload_date").rlike(r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z")
    return hits.groupBy(*HIT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(title_blank).alias("no_title"),
        F.first(~_filled("project_url")).alias("no_url"),
        F.first(_filled("upload_date") & ~F.coalesce(date_ok, F.lit(False))).alias("bad_date"),
        F.first(F.coalesce(F.size("file_names"), F.lit(0)) == 0).alias("no_files"),
        F.first(
            (F.coalesce(F.length("title"), F.lit(0)) > 500) | (F.coalesce(F.length("description"), F.lit(0)) > 1000)
        ).alias("long_text"),
    )


def flagged_records(checks: DataFrame) -> DataFrame:
    """Checked hits a curator should look at: any flag set or delivered twice."""
    return checks.filter(
        F.col("no_title") | F.col("no_url") | F.col("bad_date") | F.col("no_files") | F.col("long_text")
        | (F.col("copies") > 1)
    )


# -- per-dataset and per-repository figures ---------------------------------


def cross_term_duplicates(hits: DataFrame) -> DataFrame:
    """Datasets (repository, project_url) held by at least two distinct hits."""
    d = distinct_hits(hits.select(*HIT_KEY, "repository_name", "project_url", "query_string", "fetched_at"))
    return (
        d.filter(_filled("project_url"))
        .groupBy("repository_name", "project_url")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.count_distinct("query_string").alias("n_terms"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .filter(F.col("n_hits") >= 2)
    )


def latest_dataset_versions(hits: DataFrame) -> DataFrame:
    """Per (repository, project_url): the most recent fetch and the number of
    distinct hits of the dataset."""
    d = distinct_hits(
        hits.select(
            *HIT_KEY, "repository_name", "project_url", "fetched_at", "title", "doi", "license", "file_names"
        )
    ).filter(_filled("project_url"))
    latest = F.max(
        F.struct("fetched_at", "response_seq", "hit_pos", "title", "doi", "license", "file_names")
    ).alias("l")
    return d.groupBy("repository_name", "project_url").agg(latest, F.count(F.lit(1)).alias("n_fetches")).select(
        "repository_name",
        "project_url",
        "l.response_seq",
        "l.hit_pos",
        "l.fetched_at",
        "l.title",
        "l.doi",
        "l.license",
        "l.file_names",
        "n_fetches",
    )


def harvest_freshness(hits: DataFrame) -> DataFrame:
    """Per repository: distinct hits, last fetch and newest well-formed upload date."""
    d = distinct_hits(hits.select(*HIT_KEY, "repository_name", "fetched_at", "upload_date"))
    year_first = F.when(F.col("upload_date").rlike("^[0-9]{4}"), F.col("upload_date"))
    return d.groupBy("repository_name").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.max("fetched_at").alias("last_fetched"),
        F.max(year_first).alias("newest_upload"),
    )


MISSING_TEXT_FIELDS = (
    ("no_title", "title"),
    ("no_description", "description"),
    ("no_project_url", "project_url"),
    ("no_doi", "doi"),
    ("no_upload_date", "upload_date"),
    ("no_language", "language"),
    ("no_license", "license"),
    ("no_keywords", "keywords_raw"),
)


def missing_field_profile(hits: DataFrame) -> DataFrame:
    """Per repository: distinct hits and, per metadata field, hits lacking it."""
    d = distinct_hits(hits)
    aggs = [F.count_if(~_filled(c)).alias(name) for name, c in MISSING_TEXT_FIELDS]
    aggs += [
        F.count_if(F.coalesce(F.size("file_names"), F.lit(0)) == 0).alias("no_files"),
        F.count_if(F.coalesce(F.size("creators"), F.lit(0)) == 0).alias("no_creators"),
    ]
    return d.groupBy("repository_name").agg(F.count(F.lit(1)).alias("n_hits"), *aggs)


def monthly_harvest_volume(hits: DataFrame) -> DataFrame:
    """Per repository and fetch month: distinct hits, datasets and search terms."""
    d = distinct_hits(hits.select(*HIT_KEY, "repository_name", "fetched_at", "project_url", "query_string"))
    return d.groupBy("repository_name", F.substring(F.col("fetched_at").cast("string"), 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct(F.when(_filled("project_url"), F.col("project_url"))).alias("n_datasets"),
        F.count_distinct("query_string").alias("n_terms"),
    )


def doi_url_conflicts(hits: DataFrame) -> DataFrame:
    """DOIs seen with two or more distinct project URLs, with the URLs sorted."""
    pairs = hits.filter(_filled("doi") & _filled("project_url")).select("doi", "project_url").distinct()
    return (
        pairs.groupBy("doi")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.sort_array(F.collect_list("project_url")).alias("urls"))
        .filter(F.col("n_urls") >= 2)
    )


def new_datasets(hits: DataFrame, projects: DataFrame) -> DataFrame:
    """Project URLs of the feed that no stored project holds.

    The feed is reduced to one row per URL first (partial aggregation, so a
    URL found by every search is one row per task), and only then anti-joined
    with the distinct stored URLs.
    """
    d = distinct_hits(hits.select(*HIT_KEY, "project_url", "fetched_at")).filter(_filled("project_url"))
    per_url = d.groupBy("project_url").agg(F.count(F.lit(1)).alias("n_hits"), F.min("fetched_at").alias("first_fetched"))
    stored = projects.select("project_url").filter(F.col("project_url").isNotNull()).distinct()
    return per_url.join(stored, "project_url", "left_anti")


def vanished_datasets(projects: DataFrame, hits: DataFrame) -> DataFrame:
    """Stored projects whose project URL no longer occurs in the feed.

    The feed side is the distinct set of its URLs, so the anti-join never
    sees a URL more than once.
    """
    seen = hits.select("project_url").filter(F.col("project_url").isNotNull()).distinct()
    return (
        projects.filter(_filled("project_url"))
        .join(seen, "project_url", "left_anti")
        .select("id", "project_url", "download_repository_folder")
    )


def approx_distinct_datasets(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per repository: HyperLogLog++ estimate of distinct project URLs and the
    exact number of hit rows."""
    url = F.when(_filled("project_url"), F.col("project_url"))
    return hits.groupBy("repository_name").agg(
        F.approx_count_distinct(url, rsd).cast("double").alias("est_datasets"),
        F.count(F.lit(1)).alias("n_hits"),
    )


def approx_description_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per repository: approximate 50th, 90th and 99th percentile of the
    description length in code points (Greenwald-Khanna sketch)."""
    d = distinct_hits(hits.select(*HIT_KEY, "repository_name", "description")).filter(
        F.col("description").isNotNull()
    )
    q = F.percentile_approx(F.char_length("description"), [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("repository_name").agg(q.alias("q")).select(
        "repository_name",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# -- expected-result SQL (DuckDB) for tests ------------------------------------------

_DISTINCT_HITS = "(SELECT DISTINCT ON (response_seq, hit_pos) * FROM hit_records)"

CROSS_TERM_DUPLICATES_SQL = f"""
SELECT repository_name, project_url, count(*) AS n_hits, count(DISTINCT query_string) AS n_terms,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM {_DISTINCT_HITS} h WHERE project_url IS NOT NULL AND project_url <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

HARVEST_FRESHNESS_SQL = f"""
SELECT repository_name, count(*) AS n_hits, max(fetched_at) AS last_fetched,
       max(upload_date) FILTER (WHERE regexp_matches(upload_date, '^[0-9]{{4}}')) AS newest_upload
FROM {_DISTINCT_HITS} h GROUP BY 1
"""

MISSING_FIELD_PROFILE_SQL = f"""
SELECT repository_name, count(*) AS n_hits,
  count(*) FILTER (WHERE coalesce(title, '') = '') AS no_title,
  count(*) FILTER (WHERE coalesce(description, '') = '') AS no_description,
  count(*) FILTER (WHERE coalesce(project_url, '') = '') AS no_project_url,
  count(*) FILTER (WHERE coalesce(doi, '') = '') AS no_doi,
  count(*) FILTER (WHERE coalesce(upload_date, '') = '') AS no_upload_date,
  count(*) FILTER (WHERE coalesce(language, '') = '') AS no_language,
  count(*) FILTER (WHERE coalesce(license, '') = '') AS no_license,
  count(*) FILTER (WHERE coalesce(keywords_raw, '') = '') AS no_keywords,
  count(*) FILTER (WHERE coalesce(len(file_names), 0) = 0) AS no_files,
  count(*) FILTER (WHERE coalesce(len(creators), 0) = 0) AS no_creators
FROM {_DISTINCT_HITS} h GROUP BY 1
"""

MONTHLY_HARVEST_VOLUME_SQL = f"""
SELECT repository_name, strftime(fetched_at, '%Y-%m') AS month, count(*) AS n_hits,
       count(DISTINCT CASE WHEN project_url <> '' THEN project_url END) AS n_datasets,
       count(DISTINCT query_string) AS n_terms
FROM {_DISTINCT_HITS} h GROUP BY 1, 2
"""

DOI_URL_CONFLICTS_SQL = """
SELECT doi, count(DISTINCT project_url) AS n_urls, list_sort(list(DISTINCT project_url)) AS urls
FROM hit_records WHERE coalesce(doi, '') <> '' AND coalesce(project_url, '') <> ''
GROUP BY 1 HAVING count(DISTINCT project_url) >= 2
"""

NEW_DATASETS_SQL = f"""
SELECT project_url, count(*) AS n_hits, min(fetched_at) AS first_fetched
FROM {_DISTINCT_HITS} h
WHERE coalesce(project_url, '') <> '' AND project_url NOT IN (SELECT project_url FROM projects WHERE project_url IS NOT NULL)
GROUP BY 1
"""

VANISHED_DATASETS_SQL = """
SELECT id, project_url, download_repository_folder FROM projects
WHERE coalesce(project_url, '') <> ''
  AND project_url NOT IN (SELECT project_url FROM hit_records WHERE project_url IS NOT NULL)
"""
