"""The whole harvest: stored responses in, a fresh five-table catalog out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.plans.catalog import build_catalog
from harvestkit.plans.reports import classification_sheet, repository_report
from harvestkit.session import new_work_dir
from harvestkit.sources.adapters import hits_per_response, source_records
from harvestkit.sources.catalog_io import export_delimited, write_catalog, write_tables
from harvestkit.sources.responses import quarantine, triage_responses
from harvestkit.taxonomy import TOPIC_RULES


def harvest_counts(triaged: DataFrame) -> DataFrame:
    """Records per (repository, search term), per repository and overall.

    Every search response counts, ok or not; a search that yielded nothing
    shows 0.  The three levels come from one rollup over the search rows.
    """
    search = triaged.filter(F.col("kind") == "search").select(
        "repository_name", "query_string", hits_per_response().alias("n")
    )
    rolled = search.rollup("repository_name", "query_string").agg(
        F.sum("n").cast("long").alias("records"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "term").when(F.col("g") == 1, "repository").otherwise("all")
    return rolled.select(level.alias("level"), "repository_name", "query_string", "records")


def harvest_catalog(responses: DataFrame, divisions: DataFrame, rules=TOPIC_RULES) -> dict[str, DataFrame]:
    """Triage responses, flatten every dialect's hits with their listings and
    load the five catalog tables.  Also returns the quarantined responses and
    the harvest counters under ``quarantine`` and ``harvest_counts``."""
    spark = responses.sparkSession
    parsed = new_work_dir(spark, "parsed_responses")
    # Parsed once; only unusable responses keep their raw body.
    triaged = triage_responses(responses).withColumn("body", F.when(F.col("outcome") != "ok", F.col("body")))
    triaged.write.parquet(parsed)
    triaged = spark.read.parquet(parsed)
    # One record per (search response, position): no de-duplication shuffle.
    tables = build_catalog(source_records(triaged), divisions, rules, deduplicate=False)
    tables["quarantine"] = quarantine(triaged)
    tables["harvest_counts"] = harvest_counts(triaged)
    return tables


def publish_harvest(tables: dict[str, DataFrame], catalog_root: str, runs_root: str) -> str:
    """Publish the catalog tables as a new catalog version and the run's
    quarantine and counters next to it.  Returns the catalog version folder."""
    folder = write_catalog(tables, catalog_root)
    write_tables({k: tables[k] for k in ("quarantine", "harvest_counts")}, runs_root, folder.rsplit("/", 1)[1])
    return folder


def export_reports(projects: DataFrame, files: DataFrame, out_root: str, k: int = 20) -> DataFrame:
    """Write the classification sheet (delimited text with a header) and the
    repository report sections (Parquet) below ``out_root``; returns the sheet."""
    sheet = classification_sheet(projects, files)
    export_delimited(sheet, f"{out_root}/classification_sheet")
    sections = repository_report(projects, k)
    write_tables(sections, f"{out_root}/repository_report")
    return sheet
