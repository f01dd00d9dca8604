"""Incremental loads: appending hits to a stored catalog, and upserting the
latest fetch of every dataset.

Both keep their state as committed loads (see :mod:`harvestkit.sources.loads`):
a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.plans.catalog import (
    HIT_KEY,
    catalog_tables,
    distinct_hits,
    loadable_rows,
    prepare_records,
    with_catalog_ids,
    with_class_labels,
    with_topic_codes,
)
from harvestkit.schemas import CATALOG, RECORDS
from harvestkit.sources.loads import newest_load, read_loads, store_load
from harvestkit.taxonomy import TOPIC_RULES

# The hits that earlier loads brought; for the catalog, with their project ids.
LOADED = "loaded_hits"
MERGED_HITS = T.StructType([RECORDS[c] for c in HIT_KEY])
LOADED_HITS = T.StructType([*MERGED_HITS.fields, CATALOG["projects"]["id"]])


# -- catalog append ------------------------------------------------------------


def appended_catalog(spark: SparkSession, stored: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The stored tables plus every committed append under ``root``."""
    return {
        name: stored[name].select(*schema.fieldNames()).unionByName(read_loads(spark, root, name, schema))
        for name, schema in CATALOG.items()
    }


def append_hits(
    spark: SparkSession,
    stored: dict[str, DataFrame],
    hits: DataFrame,
    divisions: DataFrame,
    root: str,
    rules=TOPIC_RULES,
) -> dict[str, DataFrame]:
    """Append the hits not loaded before to the catalog; return all tables.

    New projects get ids after the largest stored id, in (response_seq,
    hit_pos) order, and each child table continues after its own largest id.
    Stored rows are never rewritten.  Hits are matched to earlier appends by
    (response_seq, hit_pos), so running a batch twice adds nothing.
    """
    current = appended_catalog(spark, stored, root)
    new = distinct_hits(hits)
    new = new.join(read_loads(spark, root, LOADED, LOADED_HITS), HIT_KEY, "left_anti")
    new = prepare_records(new).checkpoint(eager=True)
    if new.isEmpty():
        return current
    maxima = {}
    for name, col in (
        ("projects", "id"),
        ("project_licenses", "license_start"),
        ("project_files", "file_start"),
        ("project_keywords", "keyword_start"),
        ("person_role", "person_start"),
    ):
        maxima[col] = int(current[name].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    rows = loadable_rows(with_class_labels(with_topic_codes(new, rules), divisions))
    enriched = with_catalog_ids(rows, maxima).checkpoint(eager=True)
    tables = {name: df.select(*CATALOG[name].fieldNames()) for name, df in catalog_tables(enriched).items()}
    store_load(tables | {LOADED: enriched.select(*LOADED_HITS.fieldNames())}, root)
    return appended_catalog(spark, stored, root)


def appended_projects(spark: SparkSession, root: str) -> DataFrame:
    """The projects appended under ``root``, with the hit that each came from."""
    hits = read_loads(spark, root, LOADED, LOADED_HITS)
    return hits.join(read_loads(spark, root, "projects", CATALOG["projects"]), "id").select(
        *HIT_KEY, *CATALOG["projects"].fieldNames()
    )


# -- latest dataset versions ---------------------------------------------------

DATASET_KEY = ["repository_name", "project_url"]
LATEST_FIELDS = ["fetched_at", "response_seq", "hit_pos", "title", "doi", "license", "file_names"]
LATEST_COLS = DATASET_KEY + ["response_seq", "hit_pos", "fetched_at", "title", "doi", "license", "file_names", "n_fetches"]
LATEST = T.StructType([*[RECORDS[c] for c in LATEST_COLS[:-1]], T.StructField("n_fetches", T.LongType())])


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def merge_latest_versions(spark: SparkSession, hits: DataFrame, root: str) -> DataFrame:
    """Merge a batch of hits into the dataset table keyed by (repository,
    project_url): a newer fetch replaces the row, an older one only adds to
    n_fetches.  Hits already merged (by response_seq, hit_pos) are skipped,
    so re-running a batch changes nothing, and the result does not depend on
    the order or grouping of batches."""
    batch = distinct_hits(
        hits.select(*HIT_KEY, "repository_name", "project_url", "fetched_at", "title", "doi", "license", "file_names")
    ).filter(_filled("project_url"))
    batch = batch.join(read_loads(spark, root, LOADED, MERGED_HITS), HIT_KEY, "left_anti").checkpoint(eager=True)
    current = newest_load(spark, root, "datasets", LATEST)
    if batch.isEmpty():
        return current
    incoming = batch.groupBy(*DATASET_KEY).agg(
        F.max(F.struct(*LATEST_FIELDS)).alias("l_new"), F.count(F.lit(1)).alias("n_new")
    )
    old = current.select(*DATASET_KEY, F.struct(*LATEST_FIELDS).alias("l_old"), F.col("n_fetches").alias("n_old"))
    merged = old.join(incoming, DATASET_KEY, "full").select(
        *DATASET_KEY,
        F.greatest("l_old", "l_new").alias("l"),
        (F.coalesce("n_old", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n_fetches"),
    )
    table = merged.select(*DATASET_KEY, *[F.col(f"l.{c}").alias(c) for c in LATEST_FIELDS], "n_fetches").select(
        *LATEST_COLS
    )
    store_load({"datasets": table, LOADED: batch.select(*HIT_KEY)}, root)
    return newest_load(spark, root, "datasets", LATEST)
