"""Fixed schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

CREATOR = T.StructType([T.StructField("name", S), T.StructField("role", S)])

RESPONSES = T.StructType(
    [
        T.StructField("response_seq", L),
        T.StructField("dialect", S),
        T.StructField("kind", S),
        T.StructField("repository_id", I),
        T.StructField("repository_name", S),
        T.StructField("repository_url", S),
        T.StructField("query_string", S),
        T.StructField("page", I),
        T.StructField("listing_key", S),
        T.StructField("status", I),
        T.StructField("body", S),
        T.StructField("fetched_at", TS),
    ]
)

# One flattened search hit: the input of the catalog load.
RECORDS = T.StructType(
    [
        T.StructField("response_seq", L),
        T.StructField("hit_pos", I),
        T.StructField("fetched_at", TS),
        T.StructField("repository_id", I),
        T.StructField("repository_name", S),
        T.StructField("repository_url", S),
        T.StructField("query_string", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("project_url", S),
        T.StructField("doi", S),
        T.StructField("upload_date", S),
        T.StructField("language", S),
        T.StructField("license", S),
        T.StructField("keywords_raw", S),
        T.StructField("file_names", T.ArrayType(S)),
        T.StructField("creators", T.ArrayType(CREATOR)),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("query_string", S),
        T.StructField("repository_id", I),
        T.StructField("repository_url", S),
        T.StructField("project_url", S),
        T.StructField("version", S),
        T.StructField("type", S),
        T.StructField("primary_class", S),
        T.StructField("secondary_class", S),
        T.StructField("class", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("language", S),
        T.StructField("doi", S),
        T.StructField("upload_date", S),
        T.StructField("download_date", TS),
        T.StructField("download_repository_folder", S),
        T.StructField("download_project_folder", S),
        T.StructField("download_version_folder", S),
        T.StructField("download_method", S),
    ]
)

PROJECT_LICENSES = T.StructType(
    [T.StructField("id", L), T.StructField("project_id", L), T.StructField("license", S)]
)

PROJECT_FILES = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("project_id", L),
        T.StructField("class", S),
        T.StructField("file_name", S),
        T.StructField("file_type", S),
        T.StructField("status", S),
    ]
)

PROJECT_KEYWORDS = T.StructType(
    [T.StructField("id", L), T.StructField("project_id", L), T.StructField("keyword", S)]
)

PERSON_ROLE = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("project_id", L),
        T.StructField("name", S),
        T.StructField("role", S),
    ]
)

CATALOG = {
    "projects": PROJECTS,
    "project_licenses": PROJECT_LICENSES,
    "project_files": PROJECT_FILES,
    "project_keywords": PROJECT_KEYWORDS,
    "person_role": PERSON_ROLE,
}

REVIEWED_CLASSES = T.StructType(
    [
        T.StructField("review_id", L),
        T.StructField("project_url", S),
        T.StructField("reviewer", S),
        T.StructField("division_code", S),
        T.StructField("reviewed_at", TS),
    ]
)

DIVISIONS = T.StructType(
    [T.StructField("division_code", S), T.StructField("section", S), T.StructField("division_name", S)]
)

REPOSITORIES = T.StructType(
    [
        T.StructField("repository_id", I),
        T.StructField("repository_name", S),
        T.StructField("repository_url", S),
        T.StructField("dialect", S),
    ]
)

TABLES = {
    "responses": RESPONSES,
    "hit_records": RECORDS,
    "reviewed_classes": REVIEWED_CLASSES,
    "divisions": DIVISIONS,
    "repositories": REPOSITORIES,
    **CATALOG,
}
