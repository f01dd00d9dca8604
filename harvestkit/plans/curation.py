"""Upkeep of the stored catalog: new classes, archive records, license names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.classify import file_class
from harvestkit.operators.graph import membership_components
from harvestkit.plans.catalog import with_class_labels, with_topic_codes
from harvestkit.schemas import PROJECTS
from harvestkit.sources.adapters import base_records

CLASS_COLUMNS = ["type", "primary_class", "secondary_class"]


def reclassified(projects: DataFrame, files: DataFrame, keywords: DataFrame, divisions: DataFrame) -> DataFrame:
    """All projects with type and classes by today's rules.

    The stored values stay beside them as ``old_type``, ``old_primary_class``
    and ``old_secondary_class``; ``changed`` tells whether any differs.
    """
    # The project's type follows from its best file: analysis before primary before other data.
    rank = F.when(file_class("file_name") == "ANALYSIS_DATA", 0).when(file_class("file_name") == "PRIMARY_DATA", 1).otherwise(2)
    best = files.groupBy(F.col("project_id").alias("id")).agg(F.min(rank).alias("best"))
    words = keywords.groupBy(F.col("project_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("at"), "keyword"))).getField("keyword").alias("keywords")
    )
    named = projects.withColumnsRenamed({c: f"old_{c}" for c in CLASS_COLUMNS})
    named = named.join(best, "id", "left").join(words, "id", "left")
    kind = (
        F.when(F.col("best") == 0, "QDA_PROJECT")
        .when(F.col("best") == 1, "QD_PROJECT")
        .when(F.col("best") == 2, "OTHER_PROJECT")
        .otherwise("NOT_A_PROJECT")
    )
    out = with_class_labels(with_topic_codes(named.withColumn("type", kind)), divisions)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in CLASS_COLUMNS])
    return out.withColumn("class", F.col("primary_class")).withColumn("changed", ~same).select(
        *PROJECTS.fieldNames(), *[f"old_{c}" for c in CLASS_COLUMNS], "changed"
    )


COPIED = [
    "repository_id", "download_repository_folder", "project_url", "doi", "title", "description", "type",
    "primary_class", "secondary_class", "language", "upload_date",
]


def archive_records(
    projects: DataFrame, licenses: DataFrame, files: DataFrame, keywords: DataFrame, people: DataFrame
) -> DataFrame:
    """One nested record per dataset: projects linked by DOI or URL are merged.

    Fields come from the project downloaded last; the lists hold the distinct
    values of all projects, sorted.
    """
    links = [
        projects.filter(F.col(c) != "").select(F.col("id").alias("node"), F.concat(F.lit(f"{c}:"), c).alias("group"))
        for c in ("doi", "project_url")
    ]
    linked = membership_components(links[0].unionByName(links[1])).withColumnRenamed("node", "id")
    member = projects.select("id").join(linked, "id", "left")
    member = member.select("id", F.coalesce("component", "id").alias("dataset_id")).checkpoint(eager=True)
    latest = F.max_by(F.struct(*COPIED), F.struct("download_date", "id"))
    out = projects.join(member, "id").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_projects"), latest.alias("p"))
    out = out.select("dataset_id", "n_projects", "p.*")
    lists = {
        "licenses": (licenses, F.col("license")),
        "files": (files, F.col("file_name")),
        "keywords": (keywords, F.col("keyword")),
        "people": (people.filter(F.col("name").isNotNull()), F.struct("name", "role")),
    }
    for name, (rows, value) in lists.items():
        of = member.withColumnRenamed("id", "project_id")
        values = rows.select("project_id", value.alias("value")).join(of, "project_id").select("dataset_id", "value").distinct()
        values = values.groupBy("dataset_id").agg(F.sort_array(F.collect_list("value")).alias(name))
        out = out.join(values, "dataset_id", "left").withColumn(name, F.coalesce(name, F.array().cast(values.schema[name].dataType)))
    return out


def license_id(license: Column) -> Column:
    """One identifier for all spellings of a license: lower case, pieces joined by '-'.

    Creative Commons licenses lose their version number; nothing left is 'unknown'.
    """
    pieces = F.filter(F.split(F.lower(license), r"[\p{IsWhite_Space}_-]+"), lambda p: p != "")
    last = F.get(pieces, F.size(pieces) - 1)
    versioned = F.get(pieces, F.lit(0)).isin("cc", "cc0") & last.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    kept = F.when(versioned, F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)
    return F.when(F.size(pieces) > 0, F.array_join(kept, "-")).otherwise("unknown")


def license_normalisation(licenses: DataFrame, triaged: DataFrame) -> DataFrame:
    """Every license string in use, with its identifier and its stored and harvested rows."""
    stored = licenses.select("license", F.lit(1).alias("s"), F.lit(0).alias("h"))
    harvested = base_records(triaged).select("license", F.lit(0).alias("s"), F.lit(1).alias("h"))
    counts = stored.unionByName(harvested).filter(F.col("license").isNotNull()).groupBy("license")
    return counts.agg(F.sum("s").alias("n_stored"), F.sum("h").alias("n_harvested")).select(
        "license", license_id(F.col("license")).alias("license_id"), "n_stored", "n_harvested"
    )
