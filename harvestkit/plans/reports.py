"""Reports over a stored catalog (projects and its four child tables).

Every report is one declarative plan: grouped counts use partial (map-side)
aggregation, per-group winners use ``min`` over a struct instead of a sort,
and top-k per group uses ``row_number`` with a limit, which Spark turns into a
group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.functions.classify import division_labels
from harvestkit.functions.text import short_label

FOLDER = "download_repository_folder"


def _winner(count_col: str, label_col: str) -> Column:
    """Aggregate: the label with the largest count, ties to the smallest label."""
    return F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(label_col).alias("label")))


def catalog_summary(projects: DataFrame) -> DataFrame:
    """Number of projects and of distinct repository ids (one row)."""
    return projects.agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.count_distinct("repository_id").alias("n_repositories"),
    )


def type_distribution(projects: DataFrame) -> DataFrame:
    """Projects per (folder, type), ordered by folder then type."""
    return projects.groupBy(FOLDER, "type").agg(F.count(F.lit(1)).alias("n")).orderBy(FOLDER, "type")


def repository_list(projects: DataFrame) -> DataFrame:
    """Distinct (repository_id, folder), ordered by id then folder."""
    return projects.select("repository_id", FOLDER).distinct().orderBy("repository_id", FOLDER)


def class_histogram(projects: DataFrame) -> DataFrame:
    """Projects per (repository_id, primary_class), largest first within an id."""
    return (
        projects.groupBy("repository_id", "primary_class")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("repository_id", F.desc("n"), "primary_class")
    )


def _class_counts(projects: DataFrame, keys: list[str]) -> DataFrame:
    return projects.groupBy(*keys, "primary_class").agg(F.count(F.lit(1)).alias("n"))


def dominant_class(projects: DataFrame) -> DataFrame:
    """Most frequent primary class per (folder, type), ties to the smaller label."""
    counts = _class_counts(projects, [FOLDER, "type"])
    return counts.groupBy(FOLDER, "type").agg(_winner("n", "primary_class").alias("w")).select(
        FOLDER, "type", F.col("w.label").alias("dominant_class"), (-F.col("w.neg")).alias("n")
    )


def repository_overview(projects: DataFrame) -> DataFrame:
    """Projects per (folder, type) with the group's dominant class cut to 38
    characters ('' when null), in type_distribution order."""
    counts = _class_counts(projects, [FOLDER, "type"])
    return (
        counts.groupBy(FOLDER, "type")
        .agg(F.sum("n").alias("n"), _winner("n", "primary_class").alias("w"))
        .select(
            FOLDER,
            "type",
            "n",
            F.coalesce(F.substring("w.label", 1, 38), F.lit("")).alias("dominant_class"),
        )
        .orderBy(FOLDER, "type")
    )


def repository_findings(projects: DataFrame) -> DataFrame:
    """Per (repository_id, folder): upper-cased name, then the pooled figures of
    the id: project total, number of classes (null counts as one) and the
    dominant class."""
    counts = _class_counts(projects, ["repository_id"])
    per_id = counts.groupBy("repository_id").agg(
        F.sum("n").alias("total_projects"),
        F.count(F.lit(1)).alias("n_classes"),
        _winner("n", "primary_class").alias("w"),
    )
    listed = projects.select("repository_id", FOLDER).distinct()
    return (
        listed.join(per_id, "repository_id")
        .select(
            "repository_id",
            F.upper(FOLDER).alias("repository_name"),
            "total_projects",
            "n_classes",
            F.col("w.label").alias("dominant_class"),
        )
        .orderBy("repository_id", "repository_name")
    )


def top_classes(projects: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` primary classes per repository id with rank, a label cut to
    98 characters, the count and a short chart label."""
    counts = _class_counts(projects, ["repository_id"])
    w = Window.partitionBy("repository_id").orderBy(F.desc("n"), F.asc("primary_class"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "repository_id",
            F.col("rank").cast("int").alias("rank"),
            F.substring("primary_class", 1, 98).alias("label"),
            "n",
            short_label("primary_class").alias("short_label"),
        )
    )


def file_counts(files: DataFrame) -> DataFrame:
    """(project_id, n_files) for every project id that has files."""
    return files.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_files"))


def classification_sheet(projects: DataFrame, files: DataFrame) -> DataFrame:
    """One row per project with type, title, classes and its number of files.

    Files are counted per project before the join, so the join sees one row
    per project on each side.  Rows are ordered by repository id, type and
    title by code point, ties by project id.
    """
    counted = projects.join(file_counts(files), projects["id"] == F.col("project_id"), "left")
    return counted.orderBy("repository_id", "type", "title", "id").select(
        "repository_id",
        F.col("type").alias("project_type"),
        F.col("title").alias("project_title"),
        "primary_class",
        F.coalesce("secondary_class", F.lit("")).alias("secondary_class"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("no_project_files"),
    )


def keyword_frequencies(keywords: DataFrame) -> DataFrame:
    """Rows and distinct projects per keyword."""
    return keywords.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("project_id").alias("n_projects")
    )


def top_keywords(projects: DataFrame, keywords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords on most projects per folder, ties to the smaller keyword."""
    joined = keywords.select("project_id", "keyword").join(
        projects.select(F.col("id").alias("project_id"), FOLDER), "project_id"
    )
    counts = joined.groupBy(FOLDER, "keyword").agg(F.count_distinct("project_id").alias("n_projects"))
    w = Window.partitionBy(FOLDER).orderBy(F.desc("n_projects"), F.asc("keyword"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(FOLDER, F.col("rank").cast("int").alias("rank"), "keyword", "n_projects")
    )


def license_distribution(projects: DataFrame, licenses: DataFrame) -> DataFrame:
    """Distinct projects per (folder, license); no license row counts as null."""
    joined = projects.select("id", FOLDER).join(
        licenses.select(F.col("project_id").alias("id"), "license"), "id", "left"
    )
    return joined.groupBy(FOLDER, "license").agg(F.count_distinct("id").alias("n"))


def file_type_distribution(projects: DataFrame, files: DataFrame) -> DataFrame:
    """File rows and distinct projects per (folder, file class, file type)."""
    joined = files.select("project_id", "class", "file_type").join(
        projects.select(F.col("id").alias("project_id"), FOLDER), "project_id"
    )
    return joined.groupBy(FOLDER, "class", "file_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("project_id").alias("n_projects")
    )


def creator_productivity(projects: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct projects and folders per creator name (exact, case kept)."""
    joined = people.filter(F.col("name").isNotNull()).select("project_id", "name").join(
        projects.select(F.col("id").alias("project_id"), FOLDER), "project_id"
    )
    return joined.groupBy("name").agg(
        F.count_distinct("project_id").alias("n_projects"), F.count_distinct(FOLDER).alias("n_folders")
    )


def upload_year_trend(projects: DataFrame) -> DataFrame:
    """Projects per (folder, upload year); the year is null unless the date
    starts with four ASCII digits."""
    head = F.substring("upload_date", 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    return projects.groupBy(FOLDER, year.alias("upload_year")).agg(F.count(F.lit(1)).alias("n"))


def term_yield(projects: DataFrame) -> DataFrame:
    """Projects per (search term, type) and their share of the term's projects."""
    counts = projects.groupBy("query_string", "type").agg(F.count(F.lit(1)).alias("n"))
    per_term = Window.partitionBy("query_string")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_term))


def division_coverage(divisions: DataFrame, projects: DataFrame) -> DataFrame:
    """Per division: projects using its label as primary and as secondary class."""
    labels = division_labels(divisions).withColumnRenamed("known_label", "label")
    prim = projects.groupBy(F.col("primary_class").alias("label")).agg(F.count(F.lit(1)).alias("n_primary"))
    sec = projects.groupBy(F.col("secondary_class").alias("label")).agg(F.count(F.lit(1)).alias("n_secondary"))
    return (
        labels.join(prim, "label", "left")
        .join(sec, "label", "left")
        .select(
            "division_code",
            "label",
            F.coalesce("n_primary", F.lit(0)).alias("n_primary"),
            F.coalesce("n_secondary", F.lit(0)).alias("n_secondary"),
        )
    )


def files_per_project(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Number of projects per (folder, type, number of files)."""
    counted = projects.select("id", FOLDER, "type").join(
        file_counts(files).withColumnRenamed("project_id", "id"), "id", "left"
    )
    return counted.groupBy(FOLDER, "type", F.coalesce("n_files", F.lit(0)).alias("n_files")).agg(
        F.count(F.lit(1)).alias("n_projects")
    )


def class_cooccurrence(projects: DataFrame) -> DataFrame:
    """Projects per (primary_class, secondary_class); a null secondary is a group."""
    return projects.groupBy("primary_class", "secondary_class").agg(F.count(F.lit(1)).alias("n"))


def analysis_software_share(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Analysis-software files per (folder, file type), with distinct projects
    and the type's share of the folder's analysis files."""
    joined = (
        files.filter(F.col("class") == "ANALYSIS_DATA")
        .select("project_id", "file_type")
        .join(projects.select(F.col("id").alias("project_id"), FOLDER), "project_id")
    )
    counts = joined.groupBy(FOLDER, "file_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("project_id").alias("n_projects")
    )
    return counts.withColumn("share", F.col("n_files") / F.sum("n_files").over(Window.partitionBy(FOLDER)))


# File names that the harvest writes when a source lists no files.
PLACEHOLDER_NAMES = ("dataset.zip", "README.md", "data.qdpx", "data.pdf", "data.docx", "data.txt", "data.csv")


def placeholder_file_share(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Per folder: projects, projects whose files are all placeholders, and
    projects without files."""
    p = projects.select(F.col("id").alias("project_id"), FOLDER, "doi")
    doi_tail = F.substring_index(F.coalesce("doi", F.lit("")), "/", -1)
    name = F.col("file_name")
    is_placeholder = name.isin(*PLACEHOLDER_NAMES) | (
        name.endswith(".zip") & (F.expr("substring(file_name, 1, length(file_name) - 4)") == doi_tail)
    )
    per_project = (
        files.select("project_id", "file_name")
        .join(p.select("project_id", "doi"), "project_id")
        .groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.coalesce(is_placeholder, F.lit(False))).alias("n_placeholder"),
        )
    )
    joined = p.join(per_project, "project_id", "left")
    n_files = F.coalesce("n_files", F.lit(0))
    return joined.groupBy(FOLDER).agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.count_if((n_files > 0) & (F.col("n_placeholder") == n_files)).alias("n_placeholder_only"),
        F.count_if(n_files == 0).alias("n_no_files"),
    )


def language_distribution(projects: DataFrame) -> DataFrame:
    """Projects per (folder, declared language); null is its own group."""
    return projects.groupBy(FOLDER, "language").agg(F.count(F.lit(1)).alias("n"))


def catalog_orphans(
    projects: DataFrame,
    licenses: DataFrame,
    files: DataFrame,
    keywords: DataFrame,
    people: DataFrame,
) -> DataFrame:
    """Child rows whose project_id is null or matches no project."""
    ids = projects.select(F.col("id").alias("project_id"))
    parts = []
    for name, child in (
        ("project_licenses", licenses),
        ("project_files", files),
        ("project_keywords", keywords),
        ("person_role", people),
    ):
        parts.append(
            child.select("id", "project_id")
            .join(ids, "project_id", "left_anti")
            .select(F.lit(name).alias("child_table"), "id", "project_id")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keyword_trends(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct projects per cleaned keyword and upload year (year null unless
    the upload date starts with four ASCII digits)."""
    head = F.substring("upload_date", 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    p = projects.select(F.col("id").alias("project_id"), year.alias("upload_year"))
    return (
        keywords.select("project_id", "keyword")
        .join(p, "project_id")
        .groupBy("keyword", "upload_year")
        .agg(F.count_distinct("project_id").alias("n_projects"))
    )


def repository_overlap(projects: DataFrame) -> DataFrame:
    """DOIs catalogued in more than one repository folder: the folders in
    code-point order and the number of projects holding the DOI."""
    withdoi = projects.filter(F.col("doi").isNotNull() & (F.col("doi") != "")).select("doi", FOLDER)
    per_folder = withdoi.groupBy("doi", FOLDER).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_folder.groupBy("doi")
        .agg(
            F.count(F.lit(1)).alias("n_folders"),
            F.array_sort(F.collect_list(FOLDER)).alias("folders"),
            F.sum("n").alias("n_projects"),
        )
        .filter(F.col("n_folders") >= 2)
    )


def repository_report(projects: DataFrame, k: int = 20) -> dict[str, DataFrame]:
    """All sections of the repository report over one catalog."""
    return {
        "summary": catalog_summary(projects),
        "overview": repository_overview(projects),
        "top_classes": top_classes(projects, k),
        "findings": repository_findings(projects),
    }


# -- expected-result SQL (DuckDB) for tests ------------------------------------------
# Each statement states, over the stored tables registered as views under their
# own names, what the function of the same name returns.

CATALOG_SUMMARY_SQL = """
SELECT count(*) AS total_projects, count(DISTINCT repository_id) AS n_repositories FROM projects
"""

TYPE_DISTRIBUTION_SQL = """
SELECT download_repository_folder, type, count(*) AS n FROM projects GROUP BY 1, 2
"""

REPOSITORY_LIST_SQL = """
SELECT DISTINCT repository_id, download_repository_folder FROM projects
"""

CLASS_HISTOGRAM_SQL = """
SELECT repository_id, primary_class, count(*) AS n FROM projects GROUP BY 1, 2
"""

DOMINANT_CLASS_SQL = """
WITH c AS (SELECT download_repository_folder, type, primary_class, count(*) AS n FROM projects GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY download_repository_folder, type ORDER BY n DESC, primary_class) AS rk FROM c)
SELECT download_repository_folder, type, primary_class AS dominant_class, n FROM r WHERE rk = 1
"""

REPOSITORY_OVERVIEW_SQL = """
WITH c AS (SELECT download_repository_folder, type, primary_class, count(*) AS n FROM projects GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY download_repository_folder, type ORDER BY n DESC, primary_class) AS rk,
             sum(n) OVER (PARTITION BY download_repository_folder, type) AS total FROM c)
SELECT download_repository_folder, type, total AS n, coalesce(substr(primary_class, 1, 38), '') AS dominant_class
FROM r WHERE rk = 1
"""

REPOSITORY_FINDINGS_SQL = """
WITH c AS (SELECT repository_id, primary_class, count(*) AS n FROM projects GROUP BY 1, 2),
a AS (SELECT repository_id, sum(n) AS total_projects, count(*) AS n_classes,
             arg_min(primary_class, (-n, primary_class)) AS dominant_class FROM c GROUP BY 1),
l AS (SELECT DISTINCT repository_id, download_repository_folder FROM projects)
SELECT l.repository_id, upper(l.download_repository_folder) AS repository_name, a.total_projects, a.n_classes, a.dominant_class
FROM l JOIN a USING (repository_id)
"""

TOP_CLASSES_SQL = """
WITH c AS (SELECT repository_id, primary_class, count(*) AS n FROM projects GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY n DESC, primary_class) AS rk FROM c)
SELECT repository_id, CAST(rk AS INTEGER) AS rank, substr(primary_class, 1, 98) AS label, n,
       CASE WHEN regexp_matches(primary_class, 'Div (\\d+) - (.+)')
            THEN 'D' || regexp_extract(primary_class, 'Div (\\d+) - (.+)', 1) || ': '
                 || substr(regexp_extract(primary_class, 'Div (\\d+) - (.+)', 2), 1, 28)
            ELSE substr(primary_class, 1, 32) END AS short_label
FROM r WHERE rk <= 20
"""

KEYWORD_FREQUENCIES_SQL = """
SELECT keyword, count(*) AS n_rows, count(DISTINCT project_id) AS n_projects FROM project_keywords GROUP BY 1
"""

TOP_KEYWORDS_SQL = """
WITH c AS (SELECT p.download_repository_folder, k.keyword, count(DISTINCT k.project_id) AS n_projects
           FROM project_keywords k JOIN projects p ON k.project_id = p.id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY download_repository_folder ORDER BY n_projects DESC, keyword) AS rk FROM c)
SELECT download_repository_folder, CAST(rk AS INTEGER) AS rank, keyword, n_projects FROM r WHERE rk <= 10
"""

LICENSE_DISTRIBUTION_SQL = """
SELECT p.download_repository_folder, l.license, count(DISTINCT p.id) AS n
FROM projects p LEFT JOIN project_licenses l ON l.project_id = p.id GROUP BY 1, 2
"""

FILE_TYPE_DISTRIBUTION_SQL = """
SELECT p.download_repository_folder, f.class, f.file_type, count(*) AS n_files, count(DISTINCT f.project_id) AS n_projects
FROM project_files f JOIN projects p ON f.project_id = p.id GROUP BY 1, 2, 3
"""

CREATOR_PRODUCTIVITY_SQL = """
SELECT r.name, count(DISTINCT p.id) AS n_projects, count(DISTINCT p.download_repository_folder) AS n_folders
FROM person_role r JOIN projects p ON r.project_id = p.id WHERE r.name IS NOT NULL GROUP BY 1
"""

UPLOAD_YEAR_TREND_SQL = """
SELECT download_repository_folder,
       CASE WHEN regexp_matches(substr(upload_date, 1, 4), '^[0-9]{4}$') THEN CAST(substr(upload_date, 1, 4) AS INTEGER) END AS upload_year,
       count(*) AS n
FROM projects GROUP BY 1, 2
"""

TERM_YIELD_SQL = """
SELECT query_string, type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY query_string) AS share
FROM projects GROUP BY 1, 2
"""

DIVISION_COVERAGE_SQL = """
WITH d AS (SELECT division_code, 'Sec ' || section || ' / Div ' || division_code || ' - ' || division_name AS label FROM divisions)
SELECT d.division_code, d.label,
       (SELECT count(*) FROM projects p WHERE p.primary_class = d.label) AS n_primary,
       (SELECT count(*) FROM projects p WHERE p.secondary_class = d.label) AS n_secondary
FROM d
"""

FILES_PER_PROJECT_SQL = """
WITH f AS (SELECT project_id, count(*) AS n FROM project_files GROUP BY 1)
SELECT p.download_repository_folder, p.type, coalesce(f.n, 0) AS n_files, count(*) AS n_projects
FROM projects p LEFT JOIN f ON f.project_id = p.id GROUP BY 1, 2, 3
"""

CLASS_COOCCURRENCE_SQL = """
SELECT primary_class, secondary_class, count(*) AS n FROM projects GROUP BY 1, 2
"""

ANALYSIS_SOFTWARE_SHARE_SQL = """
SELECT p.download_repository_folder, f.file_type, count(*) AS n_files, count(DISTINCT f.project_id) AS n_projects,
       count(*) / sum(count(*)) OVER (PARTITION BY p.download_repository_folder) AS share
FROM project_files f JOIN projects p ON f.project_id = p.id
WHERE f.class = 'ANALYSIS_DATA' GROUP BY 1, 2
"""

PLACEHOLDER_FILE_SHARE_SQL = """
WITH f AS (
  SELECT f.project_id, count(*) AS n_files,
         count(*) FILTER (WHERE f.file_name IN ('dataset.zip', 'README.md', 'data.qdpx', 'data.pdf', 'data.docx', 'data.txt', 'data.csv')
               OR (suffix(f.file_name, '.zip') AND substr(f.file_name, 1, length(f.file_name) - 4)
                   = string_split(coalesce(p.doi, ''), '/')[-1])) AS n_ph
  FROM project_files f JOIN projects p ON f.project_id = p.id GROUP BY 1)
SELECT p.download_repository_folder, count(*) AS n_projects,
       count(*) FILTER (WHERE coalesce(f.n_files, 0) > 0 AND f.n_ph = f.n_files) AS n_placeholder_only,
       count(*) FILTER (WHERE coalesce(f.n_files, 0) = 0) AS n_no_files
FROM projects p LEFT JOIN f ON f.project_id = p.id GROUP BY 1
"""

LANGUAGE_DISTRIBUTION_SQL = """
SELECT download_repository_folder, language, count(*) AS n FROM projects GROUP BY 1, 2
"""

CATALOG_ORPHANS_SQL = """
SELECT 'project_licenses' AS child_table, id, project_id FROM project_licenses c WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = c.project_id)
UNION ALL SELECT 'project_files', id, project_id FROM project_files c WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = c.project_id)
UNION ALL SELECT 'project_keywords', id, project_id FROM project_keywords c WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = c.project_id)
UNION ALL SELECT 'person_role', id, project_id FROM person_role c WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = c.project_id)
"""

KEYWORD_TRENDS_SQL = """
SELECT k.keyword,
       CASE WHEN regexp_matches(substr(p.upload_date, 1, 4), '^[0-9]{4}$') THEN CAST(substr(p.upload_date, 1, 4) AS INTEGER) END AS upload_year,
       count(DISTINCT k.project_id) AS n_projects
FROM project_keywords k JOIN projects p ON k.project_id = p.id GROUP BY 1, 2
"""

REPOSITORY_OVERLAP_SQL = """
SELECT doi, count(DISTINCT download_repository_folder) AS n_folders,
       list_sort(list(DISTINCT download_repository_folder)) AS folders, count(*) AS n_projects
FROM projects WHERE coalesce(doi, '') <> '' GROUP BY 1 HAVING count(DISTINCT download_repository_folder) >= 2
"""

CLASSIFICATION_SHEET_SQL = """
WITH f AS (SELECT project_id, count(*) AS n FROM project_files GROUP BY 1)
SELECT p.repository_id, p.type AS project_type, p.title AS project_title, p.primary_class,
       coalesce(p.secondary_class, '') AS secondary_class, coalesce(f.n, 0) AS no_project_files
FROM projects p LEFT JOIN f ON f.project_id = p.id
ORDER BY p.repository_id, p.type, p.title, p.id
"""
