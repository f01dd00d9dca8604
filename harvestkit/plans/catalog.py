"""Catalog load: classify flattened hits and normalise them into five tables.

One project per distinct hit (response_seq, hit_pos), dense ids in hit order,
and child rows (licenses, files, keywords, people) whose ids are dense in
(project id, position) order.  The classified hits are computed once and
checkpointed, and the five tables are projections of that one frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.classify import (
    class_label,
    codes_from_fired,
    fired_codes,
    division_labels,
    file_class,
    file_type,
    project_type,
    topic_text,
)
from harvestkit.functions.text import clean_keywords, project_slug
from harvestkit.operators.ids import assign_dense_ids
from harvestkit.operators.joins import broadcast_if_small
from harvestkit.schemas import CREATOR
from harvestkit.taxonomy import TOPIC_RULES

HIT_KEY = ["response_seq", "hit_pos"]

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _empty_creators() -> Column:
    return F.array().cast(f"array<{CREATOR.simpleString()}>")


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per (response_seq, hit_pos); repeated deliveries are exact copies."""
    return hits.dropDuplicates(HIT_KEY)


def prepare_records(records: DataFrame) -> DataFrame:
    """Normalise list columns and derive cleaned keywords and the project type."""
    return (
        records.withColumn("file_names", F.coalesce("file_names", _empty_strings()))
        .withColumn("creators", F.coalesce("creators", _empty_creators()))
        .withColumn("keywords", clean_keywords("keywords_raw"))
        .withColumn("type", project_type("file_names"))
    )


def with_fired_codes(records: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Add ``fired``: the distinct codes of the topic rules that fire on the
    record's text (title, description, cleaned ``keywords``)."""
    return records.withColumn("_text", topic_text("title", "description", "keywords")).withColumn(
        "fired", fired_codes(F.col("_text"), rules)
    ).drop("_text")


def with_codes_from_fired(records: DataFrame) -> DataFrame:
    """Add primary_code and secondary_code from ``fired`` and ``type``."""
    return (
        records.withColumn("_codes", codes_from_fired("fired", "type"))
        .withColumn("primary_code", F.col("_codes.primary_code"))
        .withColumn("secondary_code", F.col("_codes.secondary_code"))
        .drop("_codes")
    )


def with_topic_codes(records: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Add primary_code and secondary_code from the ordered topic rules.

    ``records`` must carry ``keywords`` and ``type`` (see :func:`prepare_records`).
    The rule evaluation is materialised in one column so it runs once per row.
    """
    return with_codes_from_fired(with_fired_codes(records, rules)).drop("fired")


def with_class_labels(records: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add primary_class and secondary_class labels through the division lookup."""
    labels = broadcast_if_small(division_labels(divisions))
    prim = labels.select(F.col("division_code").alias("_pc"), F.col("known_label").alias("_pl"))
    sec = labels.select(F.col("division_code").alias("_sc"), F.col("known_label").alias("_sl"))
    out = records.join(prim, records["primary_code"] == prim["_pc"], "left")
    out = out.join(sec, out["secondary_code"] == sec["_sc"], "left")
    return (
        out.withColumn("primary_class", class_label("primary_code", "_pl"))
        .withColumn("secondary_class", class_label("secondary_code", "_sl"))
        .drop("_pc", "_pl", "_sc", "_sl")
    )


def with_catalog_ids(records: DataFrame, offsets: dict[str, Column | int] | None = None) -> DataFrame:
    """Add the project id and the first child id of each child table.

    Ids are dense from 1 in (response_seq, hit_pos) order; each child table's
    ids are dense in (project id, position) order.  ``offsets`` shifts any of
    ``id``, ``license_start``, ``file_start``, ``keyword_start`` and
    ``person_start`` (appending after a stored catalog's largest ids).
    """
    weights = {
        "id": F.lit(1),
        "file_start": F.size("file_names"),
        "keyword_start": F.size("keywords"),
        "person_start": F.size("creators"),
    }
    out = assign_dense_ids(records, HIT_KEY, weights)
    if not offsets:
        return out

    def shift(name: str) -> Column:
        off = offsets.get(name, 0)
        return F.lit(off) if isinstance(off, int) else off

    if "license_start" in offsets:
        out = out.withColumn("license_start", F.col("id") + shift("license_start"))
    for name in ("id", "file_start", "keyword_start", "person_start"):
        if name in offsets:
            out = out.withColumn(name, F.col(name) + shift(name))
    return out


def classified_hits(hits: DataFrame, divisions: DataFrame, rules=TOPIC_RULES, deduplicate: bool = True) -> DataFrame:
    """Distinct, prepared and classified hits.

    Classification runs right after the de-duplication shuffle, spread over
    all its partitions, and before ids are numbered.
    """
    recs = distinct_hits(hits) if deduplicate else hits
    return with_class_labels(with_topic_codes(prepare_records(recs), rules), divisions)


def _project_columns() -> list[Column]:
    """Every column of a projects row but its id."""
    return [
        F.col("query_string"),
        F.col("repository_id"),
        F.col("repository_url"),
        F.col("project_url"),
        F.lit("v1.0").alias("version"),
        F.col("type"),
        F.col("primary_class"),
        F.col("secondary_class"),
        F.col("primary_class").alias("class"),
        F.substring(F.coalesce("title", F.lit("")), 1, 500).alias("title"),
        F.substring(F.coalesce("description", F.lit("")), 1, 1000).alias("description"),
        F.col("language"),
        F.coalesce("doi", F.lit("")).alias("doi"),
        F.col("upload_date"),
        F.substring(F.col("fetched_at").cast("string"), 1, 19).cast("timestamp_ntz").alias("download_date"),
        F.col("repository_name").alias("download_repository_folder"),
        project_slug("repository_id", "title").alias("download_project_folder"),
        F.lit("v1").alias("download_version_folder"),
        F.lit("API").alias("download_method"),
    ]


PROJECT_COLUMNS = [
    "id", "query_string", "repository_id", "repository_url", "project_url", "version", "type", "primary_class",
    "secondary_class", "class", "title", "description", "language", "doi", "upload_date", "download_date",
    "download_repository_folder", "download_project_folder", "download_version_folder", "download_method",
]

CHILD_COLUMNS = ["license", "file_names", "keywords", "creators"]


def loadable_rows(classified: DataFrame) -> DataFrame:
    """What the five tables need of each classified hit, without ids.

    Classification has already seen the full text; the title is cut to 500 and
    the description to 1,000 characters here, before rows are moved to number them.
    """
    return classified.select(*HIT_KEY, *_project_columns(), *CHILD_COLUMNS)


def project_rows(enriched: DataFrame) -> DataFrame:
    """The 20-column projects row of each numbered row."""
    return enriched.select(*PROJECT_COLUMNS)


def license_rows(enriched: DataFrame) -> DataFrame:
    """One license row per project; null or '' becomes 'unknown'.

    The row's id is ``license_start`` when the frame carries it (appends to a
    stored catalog), else the project id.
    """
    lid = F.col("license_start") if "license_start" in enriched.columns else F.col("id")
    return enriched.select(
        lid.alias("id"),
        F.col("id").alias("project_id"),
        F.when(F.coalesce(F.col("license"), F.lit("")) == "", "unknown").otherwise(F.col("license")).alias("license"),
    )


def file_rows(enriched: DataFrame) -> DataFrame:
    """One files row per listed name, in list order, repeats kept."""
    return enriched.select("id", "file_start", F.posexplode("file_names").alias("pos", "file_name")).select(
        (F.col("file_start") + F.col("pos")).alias("id"),
        F.col("id").alias("project_id"),
        file_class("file_name").alias("class"),
        "file_name",
        file_type("file_name").alias("file_type"),
        F.lit("SUCCEEDED").alias("status"),
    )


def keyword_rows(enriched: DataFrame) -> DataFrame:
    """One keywords row per cleaned keyword, in order, repeats kept."""
    return enriched.select("id", "keyword_start", F.posexplode("keywords").alias("pos", "keyword")).select(
        (F.col("keyword_start") + F.col("pos")).alias("id"), F.col("id").alias("project_id"), "keyword"
    )


def person_rows(enriched: DataFrame) -> DataFrame:
    """One person_role row per creator, name and role as given."""
    return enriched.select("id", "person_start", F.posexplode("creators").alias("pos", "c")).select(
        (F.col("person_start") + F.col("pos")).alias("id"),
        F.col("id").alias("project_id"),
        F.col("c.name").alias("name"),
        F.col("c.role").alias("role"),
    )


def catalog_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """The five catalog tables as projections of one enriched frame."""
    return {
        "projects": project_rows(enriched),
        "project_licenses": license_rows(enriched),
        "project_files": file_rows(enriched),
        "project_keywords": keyword_rows(enriched),
        "person_role": person_rows(enriched),
    }


def build_catalog_from_fired(records: DataFrame, divisions: DataFrame) -> dict[str, DataFrame]:
    """The five catalog tables from records whose rule results are stored.

    ``records`` carry the record columns plus ``keywords`` (cleaned) and
    ``fired`` (see :func:`with_fired_codes`); only the type, the code choice,
    the labels and the ids are derived here, so no text is searched again.
    """
    recs = (
        records.withColumn("file_names", F.coalesce("file_names", _empty_strings()))
        .withColumn("creators", F.coalesce("creators", _empty_creators()))
        .withColumn("type", project_type("file_names"))
    )
    recs = loadable_rows(with_class_labels(with_codes_from_fired(recs), divisions)).checkpoint(eager=True)
    return catalog_tables(with_catalog_ids(recs).checkpoint(eager=True))


def build_catalog(
    hits: DataFrame, divisions: DataFrame, rules=TOPIC_RULES, deduplicate: bool = True
) -> dict[str, DataFrame]:
    """Classify and normalise hits into the five catalog tables.

    The loadable rows (project columns already cut to size, plus the child
    lists) are checkpointed to the shared checkpoint folder first: the regex
    classification runs once, the five projections read the stored result,
    and a lost executor costs a re-read instead of a recomputation.
    """
    rows = loadable_rows(classified_hits(hits, divisions, rules, deduplicate)).checkpoint(eager=True)
    return catalog_tables(with_catalog_ids(rows).checkpoint(eager=True))
