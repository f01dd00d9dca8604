"""The end-to-end run: fresh catalog, exported sheet and report, counters."""

import glob

from pyspark.sql import functions as F

from harvestkit import jobs
from harvestkit.plans.harvest import harvest_counts
from harvestkit.sources.catalog_io import read_delimited
from harvestkit.sources.responses import triage_responses
from harvestkit.sources.tables import read_table


def test_full_run_outputs(spark, sf001, scratch_dir):
    run = f"{scratch_dir}/run"
    sheet = jobs.full_run(spark, sf001, run)
    rows = sheet.collect()
    counts = harvest_counts(triage_responses(read_table(spark, sf001, "responses")))
    total = counts.filter(F.col("level") == "all").first().records
    assert len(rows) == total
    assert all(r.no_project_files >= 1 for r in rows)
    keys = [(r.repository_id, r.project_type, r.project_title) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode("utf-8"), k[2].encode("utf-8")))

    exported = read_delimited(spark, f"{run}/reports/classification_sheet", sheet.schema).collect()
    assert [tuple(r) for r in exported] == [tuple(r) for r in rows]
    sections = {p.rsplit("/", 1)[1] for p in glob.glob(f"{run}/reports/repository_report/v*/*")}
    assert sections == {"summary", "overview", "top_classes", "findings"}
    published = glob.glob(f"{run}/harvest/v*/harvest_counts")
    assert published and spark.read.parquet(published[0]).filter("level = 'all'").first().records == total


def test_report_and_review_tables_are_written(spark, odd, scratch_dir):
    run, review = f"{scratch_dir}/report", f"{scratch_dir}/review"
    findings = jobs.repository_report(spark, odd, run).collect()
    sections = {p.rsplit("/", 1)[1] for p in glob.glob(f"{run}/v*/*")}
    assert sections == {"summary", "overview", "top_classes", "findings"}
    assert len(findings) == spark.read.parquet(glob.glob(f"{run}/v*/findings")[0]).count()

    checks = jobs.record_checks(spark, odd, review)
    flagged = checks.filter("no_title OR no_url OR bad_date OR no_files OR long_text OR copies > 1").count()
    assert spark.read.parquet(review).count() == flagged > 0
