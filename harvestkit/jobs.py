"""Runnable jobs: each takes a SparkSession and a folder of input tables.

The folder holds one ``<table>.parquet`` per input table (hit_records,
responses, the stored catalog tables, reviewed_classes, divisions).  Each job
reads what it needs with the declared schemas, runs one plan and returns the
result as a DataFrame.  Jobs that write tables take the folder as ``output``;
without it they use a fresh folder below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from harvestkit.plans import catalog as cat
from harvestkit.plans import curation, discovery, feed, harvest, monitoring, planning, relations, reports, reviews
from harvestkit.session import ensure_checkpoint_dir, new_work_dir
from harvestkit.sources import adapters, catalog_io, responses as resp
from harvestkit.sources.tables import read_table

LOG = logging.getLogger(__name__)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, base, name)


def _published_projects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_io.read_published(spark, folder, "projects", catalog_io.CATALOG["projects"])


def _catalog(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: _t(spark, base, name) for name in catalog_io.CATALOG}


# -- stored-catalog reports --------------------------------------------------


def catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.catalog_summary(_t(spark, base, "projects"))


def type_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.type_distribution(_t(spark, base, "projects"))


def repository_list(spark: SparkSession, base: str) -> DataFrame:
    return reports.repository_list(_t(spark, base, "projects"))


def class_histogram(spark: SparkSession, base: str) -> DataFrame:
    return reports.class_histogram(_t(spark, base, "projects"))


def repository_findings(spark: SparkSession, base: str) -> DataFrame:
    return reports.repository_findings(_t(spark, base, "projects"))


def dominant_class(spark: SparkSession, base: str) -> DataFrame:
    return reports.dominant_class(_t(spark, base, "projects"))


def top_classes(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return reports.top_classes(_t(spark, base, "projects"), k)


def repository_overview(spark: SparkSession, base: str) -> DataFrame:
    return reports.repository_overview(_t(spark, base, "projects"))


def keyword_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return reports.keyword_frequencies(_t(spark, base, "project_keywords"))


def top_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_keywords(_t(spark, base, "projects"), _t(spark, base, "project_keywords"), k)


def license_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.license_distribution(_t(spark, base, "projects"), _t(spark, base, "project_licenses"))


def file_type_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.file_type_distribution(_t(spark, base, "projects"), _t(spark, base, "project_files"))


def creator_productivity(spark: SparkSession, base: str) -> DataFrame:
    return reports.creator_productivity(_t(spark, base, "projects"), _t(spark, base, "person_role"))


def upload_year_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.upload_year_trend(_t(spark, base, "projects"))


def term_yield(spark: SparkSession, base: str) -> DataFrame:
    return reports.term_yield(_t(spark, base, "projects"))


def division_coverage(spark: SparkSession, base: str) -> DataFrame:
    return reports.division_coverage(_t(spark, base, "divisions"), _t(spark, base, "projects"))


def files_per_project(spark: SparkSession, base: str) -> DataFrame:
    return reports.files_per_project(_t(spark, base, "projects"), _t(spark, base, "project_files"))


def class_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return reports.class_cooccurrence(_t(spark, base, "projects"))


def analysis_software_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.analysis_software_share(_t(spark, base, "projects"), _t(spark, base, "project_files"))


def placeholder_file_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.placeholder_file_share(_t(spark, base, "projects"), _t(spark, base, "project_files"))


def language_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.language_distribution(_t(spark, base, "projects"))


def catalog_orphans(spark: SparkSession, base: str) -> DataFrame:
    c = _catalog(spark, base)
    return reports.catalog_orphans(
        c["projects"], c["project_licenses"], c["project_files"], c["project_keywords"], c["person_role"]
    )


def keyword_trends(spark: SparkSession, base: str) -> DataFrame:
    return reports.keyword_trends(_t(spark, base, "projects"), _t(spark, base, "project_keywords"))


def repository_overlap(spark: SparkSession, base: str) -> DataFrame:
    return reports.repository_overlap(_t(spark, base, "projects"))


def classification_sheet(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The classification sheet over the stored catalog: exported as delimited
    text, and returned in reading order."""
    sheet = reports.classification_sheet(_t(spark, base, "projects"), _t(spark, base, "project_files"))
    catalog_io.export_delimited(sheet, output or new_work_dir(spark, "classification_sheet"))
    return sheet


def repository_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write every section of the repository report; return the findings."""
    sections = reports.repository_report(_t(spark, base, "projects"))
    folder = catalog_io.write_tables(sections, output or new_work_dir(spark, "repository_report"))
    return spark.read.parquet(f"{folder}/findings").orderBy("repository_id", "repository_name")


# -- hit feed ----------------------------------------------------------------


def _hits(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "hit_records")


def project_types(spark: SparkSession, base: str) -> DataFrame:
    return feed.project_types(_hits(spark, base))


def topic_classes(spark: SparkSession, base: str) -> DataFrame:
    return feed.topic_classes(_hits(spark, base))


def project_slugs(spark: SparkSession, base: str) -> DataFrame:
    return feed.project_slugs(_hits(spark, base))


def catalog_licenses(spark: SparkSession, base: str) -> DataFrame:
    return feed.catalog_licenses(_hits(spark, base))


def catalog_files(spark: SparkSession, base: str) -> DataFrame:
    return feed.catalog_files(_hits(spark, base))


def catalog_keywords(spark: SparkSession, base: str) -> DataFrame:
    return feed.catalog_keywords(_hits(spark, base))


def catalog_people(spark: SparkSession, base: str) -> DataFrame:
    return feed.catalog_people(_hits(spark, base))


def fallback_class_records(spark: SparkSession, base: str) -> DataFrame:
    return feed.fallback_class_records(_hits(spark, base))


def rule_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    return feed.rule_hit_counts(_hits(spark, base))


def record_checks(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Check every hit; flagged hits are written to a review table."""
    checks = feed.record_checks(_hits(spark, base)).checkpoint(eager=True)
    feed.flagged_records(checks).write.parquet(output or new_work_dir(spark, "record_review"))
    return checks


def cross_term_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return feed.cross_term_duplicates(_hits(spark, base))


def harvest_freshness(spark: SparkSession, base: str) -> DataFrame:
    return feed.harvest_freshness(_hits(spark, base))


def missing_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return feed.missing_field_profile(_hits(spark, base))


def monthly_harvest_volume(spark: SparkSession, base: str) -> DataFrame:
    return feed.monthly_harvest_volume(_hits(spark, base))


def doi_url_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return feed.doi_url_conflicts(_hits(spark, base))


def new_datasets(spark: SparkSession, base: str) -> DataFrame:
    return feed.new_datasets(_hits(spark, base), _t(spark, base, "projects"))


def vanished_datasets(spark: SparkSession, base: str) -> DataFrame:
    return feed.vanished_datasets(_t(spark, base, "projects"), _hits(spark, base))


def approx_distinct_datasets(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_distinct_datasets(_hits(spark, base))


def approx_description_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_description_quantiles(_hits(spark, base))


def catalog_build(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Load the hit feed into a new catalog version; return its projects."""
    tables = cat.build_catalog(_hits(spark, base), _t(spark, base, "divisions"))
    folder = catalog_io.write_catalog(tables, output or new_work_dir(spark, "catalog"))
    return _published_projects(spark, folder)


# -- reviews -----------------------------------------------------------------


def class_labels(spark: SparkSession, base: str) -> DataFrame:
    return reviews.class_labels(_t(spark, base, "reviewed_classes"), _t(spark, base, "divisions"))


def reviewer_agreement(spark: SparkSession, base: str) -> DataFrame:
    return reviews.reviewer_agreement(_t(spark, base, "reviewed_classes"))


def review_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return reviews.review_conflicts(_t(spark, base, "reviewed_classes"))


def rule_review_agreement(spark: SparkSession, base: str) -> DataFrame:
    return reviews.rule_review_agreement(_hits(spark, base), _t(spark, base, "reviewed_classes"))


def reviewer_reliability(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each reviewer's error rate; each dataset's likeliest division is written with its probability."""
    from harvestkit.plans import reliability

    rates, truths = reliability.reviewer_reliability(_t(spark, base, "reviewed_classes"))
    truths.write.parquet(output or new_work_dir(spark, "reviewer_reliability"))
    return rates


def review_as_of(spark: SparkSession, base: str) -> DataFrame:
    from harvestkit.plans import reliability

    return reliability.review_as_of(_t(spark, base, "reviewed_classes"), _hits(spark, base))


def keyword_division_rules(spark: SparkSession, base: str) -> DataFrame:
    from harvestkit.plans import associations

    return associations.keyword_division_rules(_hits(spark, base), _t(spark, base, "reviewed_classes"))


# -- stored responses ----------------------------------------------------------


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "responses")


def load_responses(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return resp.read_responses(spark, f"{base.rstrip('/')}/responses.parquet")


def response_triage(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Label every response; the non-ok ones are written to a quarantine table."""
    triaged = resp.triage_responses(_responses(spark, base)).checkpoint(eager=True)
    resp.quarantine(triaged).write.parquet(output or new_work_dir(spark, "quarantine"))
    return triaged.select("response_seq", "outcome")


def response_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    return resp.response_outcome_rates(_responses(spark, base))


def latest_listings(spark: SparkSession, base: str) -> DataFrame:
    return resp.latest_listings(resp.triage_responses(_responses(spark, base)))


def zenodo_records(spark: SparkSession, base: str) -> DataFrame:
    return adapters.zenodo_records(resp.triage_responses(_responses(spark, base)))


def dataverse_records(spark: SparkSession, base: str) -> DataFrame:
    return adapters.dataverse_records(resp.triage_responses(_responses(spark, base)))


def github_records(spark: SparkSession, base: str) -> DataFrame:
    return adapters.github_records(resp.triage_responses(_responses(spark, base)))


def source_records_union(spark: SparkSession, base: str) -> DataFrame:
    return adapters.source_records(resp.triage_responses(_responses(spark, base)))


def listing_coverage(spark: SparkSession, base: str) -> DataFrame:
    return adapters.listing_coverage(resp.triage_responses(_responses(spark, base)))


def harvest_counts(spark: SparkSession, base: str) -> DataFrame:
    return harvest.harvest_counts(resp.triage_responses(_responses(spark, base)))


def harvest_catalog(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Harvest the stored responses into a new catalog version; return projects."""
    tables = harvest.harvest_catalog(_responses(spark, base), _t(spark, base, "divisions"))
    run = output or new_work_dir(spark, "harvest_catalog")
    folder = harvest.publish_harvest(tables, f"{run}/catalog", f"{run}/harvest")
    return _published_projects(spark, folder)


def full_run(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Harvest into a fresh catalog, then export the classification sheet and
    the repository report from it; returns the sheet rows."""
    tables = harvest.harvest_catalog(_responses(spark, base), _t(spark, base, "divisions"))
    run = output or new_work_dir(spark, "full_run")
    folder = harvest.publish_harvest(tables, f"{run}/catalog", f"{run}/harvest")
    stored = catalog_io.read_catalog(spark, folder)
    harvest.export_reports(stored["projects"], stored["project_files"], f"{run}/reports")
    from harvestkit.plans.reports import classification_sheet as sheet

    return sheet(stored["projects"], stored["project_files"])


# -- relations ---------------------------------------------------------------


def coauthor_pairs(spark: SparkSession, base: str) -> DataFrame:
    return relations.coauthor_pairs(_t(spark, base, "person_role"))


def keyword_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return relations.keyword_cooccurrence(_t(spark, base, "project_keywords"))


def creator_communities(spark: SparkSession, base: str) -> DataFrame:
    return relations.creator_communities(_t(spark, base, "person_role"))


def creator_rank(spark: SparkSession, base: str) -> DataFrame:
    return relations.creator_rank(_t(spark, base, "person_role"))


def dataset_clusters(spark: SparkSession, base: str) -> DataFrame:
    return relations.dataset_clusters(_hits(spark, base))


def near_duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    return relations.near_duplicate_titles(_t(spark, base, "projects"))


def approx_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    return relations.approx_top_keywords(_t(spark, base, "project_keywords"))


def review_sample(spark: SparkSession, base: str) -> DataFrame:
    return relations.review_sample(_t(spark, base, "projects"))


# -- streaming -----------------------------------------------------------------


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    from harvestkit.schemas import TABLES
    from harvestkit.streaming.common import stream_table

    ensure_checkpoint_dir(spark)
    return stream_table(spark, base, name, TABLES[name])


def stream_harvest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Harvest counters kept by a stream over the stored responses."""
    from harvestkit.streaming import jobs as sj

    run = new_work_dir(spark, "stream_harvest_counts")
    sj.harvest_counts_stream(_stream(spark, base, "responses"), f"{run}/out", f"{run}/checkpoint")
    return sj.harvest_counts_result(spark, f"{run}/out")


def daily_hit_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hits per repository and fetch day, from the hit feed as a stream."""
    from harvestkit.streaming import jobs as sj

    run = new_work_dir(spark, "daily_hit_counts_stream")
    sj.daily_hit_counts_stream(_stream(spark, base, "hit_records"), f"{run}/out", f"{run}/checkpoint")
    return sj.daily_hit_counts_result(spark, f"{run}/out")


def blocked_source_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Repository-days with at least two failed or bot-check responses."""
    from harvestkit.streaming import jobs as sj

    run = new_work_dir(spark, "blocked_source_alerts")
    sj.blocked_source_stream(_stream(spark, base, "responses"), f"{run}/out", f"{run}/checkpoint")
    return sj.blocked_source_result(spark, f"{run}/out")


def first_sightings_stream(spark: SparkSession, base: str) -> DataFrame:
    """First sighting of every dataset in the hit feed, as a stream of alerts."""
    from harvestkit.streaming import jobs as sj

    run = new_work_dir(spark, "first_sightings_stream")
    sj.first_sightings_stream(_stream(spark, base, "hit_records"), f"{run}/alerts", f"{run}/checkpoint")
    return sj.first_sightings_result(spark, f"{run}/alerts")


def harvest_stream(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The harvest fed by a response stream, publishing a catalog version after
    every batch; returns the projects of the last one."""
    from harvestkit.streaming import jobs as sj

    run = output or new_work_dir(spark, "harvest_stream")
    sj.harvest_stream(
        _stream(spark, base, "responses"), f"{run}/store", f"{run}/checkpoint", _t(spark, base, "divisions"), f"{run}/catalog", 1
    )
    return _published_projects(spark, catalog_io.latest_version(spark, f"{run}/catalog"))


def stream_catalog_refresh(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Append the hit feed, read as a stream, to the stored catalog; return the added projects.

    Run again on the same ``output``, it adds only hits that are new since.
    """
    from harvestkit.plans.incremental import appended_projects
    from harvestkit.streaming import jobs as sj

    run = output or new_work_dir(spark, "stream_catalog_refresh")
    hits, divisions = _stream(spark, base, "hit_records"), _t(spark, base, "divisions")
    sj.catalog_refresh_stream(hits, _catalog(spark, base), divisions, f"{run}/catalog", f"{run}/checkpoint")
    return appended_projects(spark, f"{run}/catalog")


def listing_delays_stream(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """How long each hit waits for its file listing, from the response stream.

    Run again on the same ``output``, it goes on with the responses that are new since.
    """
    from harvestkit.streaming import requests

    run = output or new_work_dir(spark, "listing_delays_stream")
    requests.listing_delays_stream(_stream(spark, base, "responses"), f"{run}/store", f"{run}/checkpoint")
    return requests.listing_delays(spark, f"{run}/store")


def retry_schedule_stream(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """When each failed request is due again, from the response stream; continues like the job above."""
    from harvestkit.streaming import requests

    run = output or new_work_dir(spark, "retry_schedule_stream")
    requests.retry_schedule_stream(_stream(spark, base, "responses"), f"{run}/store", f"{run}/checkpoint")
    return requests.retry_schedule_result(spark, f"{run}/store")


# -- incremental loads -----------------------------------------------------------


def catalog_append(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Append the hit feed to the stored catalog; return the stored plus appended projects.

    ``output`` holds what earlier runs appended, so hits loaded before are not
    loaded again; without it the run starts in a new folder.
    """
    from harvestkit.plans.incremental import append_hits

    tables = append_hits(
        spark, _catalog(spark, base), _hits(spark, base), _t(spark, base, "divisions"), output or new_work_dir(spark, "catalog_append")
    )
    return tables["projects"]


def latest_dataset_versions(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Merge the hit feed into the dataset table in ``output``, by default a new one; return the table."""
    from harvestkit.plans.incremental import merge_latest_versions

    return merge_latest_versions(spark, _hits(spark, base), output or new_work_dir(spark, "latest_dataset_versions"))


def dataset_history(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Merge the hit feed into the metadata history in ``output``, by default a new one; return the history."""
    from harvestkit.plans.history import merge_history

    return merge_history(spark, _hits(spark, base), output or new_work_dir(spark, "dataset_history"))


# -- upkeep and planning ------------------------------------------------------------


def archive_export(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write one nested record per dataset, split by repository, and return the records.

    A further export to the same folder becomes its newest version, which is
    what readers get.  The log names the folder written.
    """
    c = _catalog(spark, base)
    records = curation.archive_records(
        c["projects"], c["project_licenses"], c["project_files"], c["project_keywords"], c["person_role"]
    )
    root = output or new_work_dir(spark, "archive_export")
    folder = catalog_io.write_tables({"datasets": records}, root, split_by={"datasets": "download_repository_folder"})
    LOG.info("archive records written to %s/datasets", folder)
    return catalog_io.read_published(spark, folder, "datasets", records.schema)


def catalog_reclassify(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the projects with type and classes by today's rules; return old and new values."""
    rows = curation.reclassified(
        _t(spark, base, "projects"), _t(spark, base, "project_files"), _t(spark, base, "project_keywords"), _t(spark, base, "divisions")
    ).checkpoint(eager=True)
    projects = rows.select(*catalog_io.CATALOG["projects"].fieldNames())
    catalog_io.write_tables({"projects": projects}, output or new_work_dir(spark, "catalog_reclassify"))
    return rows.select(
        "id", "old_type", "type", "old_primary_class", "primary_class", "old_secondary_class", "secondary_class", "changed"
    )


def refetch_plan(spark: SparkSession, base: str) -> DataFrame:
    return planning.refetch_plan(_responses(spark, base))


def search_term_plan(spark: SparkSession, base: str) -> DataFrame:
    return planning.search_term_plan(_hits(spark, base))


def outage_episodes(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.outage_episodes(_responses(spark, base))


def harvest_volume_breaks(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.harvest_volume_breaks(_hits(spark, base))


def search_term_suggestions(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return discovery.search_term_suggestions(_t(spark, base, "projects"), k)


def related_datasets(spark: SparkSession, base: str) -> DataFrame:
    return discovery.related_datasets(_t(spark, base, "projects"))


def creator_identities(spark: SparkSession, base: str) -> DataFrame:
    from harvestkit.plans import identities

    return identities.creator_identities(_t(spark, base, "person_role"))


def license_normalisation(spark: SparkSession, base: str) -> DataFrame:
    return curation.license_normalisation(_t(spark, base, "project_licenses"), resp.triage_responses(_responses(spark, base)))


# -- learned models ----------------------------------------------------------------


def division_classifier(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Train the division classifier on review labels, store the model and the
    held-out accuracy report, and predict a code for every hit."""
    from harvestkit.plans import learning

    hits = _hits(spark, base)
    features = learning.hit_features(hits).checkpoint(eager=True)
    model, data = learning.train_division_classifier(features, _t(spark, base, "reviewed_classes"))
    run = output or new_work_dir(spark, "division_classifier")
    model.write().save(f"{run}/model")
    learning.holdout_accuracy(model, data, hits).write.parquet(f"{run}/holdout_accuracy")
    return learning.division_predictions(model, features)


def description_topics(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Topic of every stored project's description from an LDA model."""
    from harvestkit.plans import learning

    assignments, topics = learning.description_topics(_t(spark, base, "projects"))
    topics.write.parquet(f"{output or new_work_dir(spark, 'description_topics')}/topics")
    return assignments


def classifier_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    """Train the division classifier and report, on the held-out reviewed
    datasets, its accuracy and that of the keyword rules."""
    from harvestkit.plans import learning

    reviews = _t(spark, base, "reviewed_classes")
    hits = learning.reviewed_hits(_hits(spark, base), reviews).checkpoint(eager=True)
    features = learning.hit_features(hits).checkpoint(eager=True)
    model, data = learning.train_division_classifier(features, reviews)
    return learning.holdout_accuracy(model, data, hits)
