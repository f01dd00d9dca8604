"""Streams and incremental loads give the batch answer whatever the arrival
order, batching or restarts."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from harvestkit.plans import feed
from harvestkit.plans.harvest import harvest_counts
from harvestkit.plans.incremental import append_hits, merge_latest_versions
from harvestkit.schemas import RECORDS, RESPONSES
from harvestkit.sources.responses import triage_responses
from harvestkit.sources.tables import read_table
from harvestkit.streaming import jobs as sj
from harvestkit.streaming.common import read_stream


def _split(src: str, dest: str, parts: int, reverse: bool) -> list[str]:
    """Write a table as ``parts`` files; later files hold earlier rows when reversed."""
    import os

    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    paths = []
    for i, (a, b) in enumerate(bounds):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(a, b - a), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_counts_and_first_sightings_stream(spark, sf001, scratch_dir):
    # Arrival in table order: the table's own late rows are at most 30 days
    # late, which the watermark allows.
    _split(f"{sf001}/hit_records.parquet", f"{scratch_dir}/in", 4, reverse=False)
    # Reversed arrival for first sightings, which keeps state without a bound.
    _split(f"{sf001}/hit_records.parquet", f"{scratch_dir}/rev", 4, reverse=True)
    stream = read_stream(spark, f"{scratch_dir}/in", RECORDS, max_files=1)
    sj.daily_hit_counts_stream(stream, f"{scratch_dir}/daily", f"{scratch_dir}/ck1")
    got = sj.daily_hit_counts_result(spark, f"{scratch_dir}/daily")
    hits = read_table(spark, sf001, "hit_records")
    expected = (
        feed.distinct_hits(hits).groupBy("repository_name", F.to_date("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("n_hits"))
    )
    assert _rows(got, ["repository_name", "day", "n_hits"]) == _rows(expected, ["repository_name", "day", "n_hits"])

    sj.first_sightings_stream(read_stream(spark, f"{scratch_dir}/rev", RECORDS, max_files=1), f"{scratch_dir}/alerts", f"{scratch_dir}/ck2")
    first = sj.first_sightings_result(spark, f"{scratch_dir}/alerts")
    d = hits.filter((F.col("project_url").isNotNull()) & (F.col("project_url") != ""))
    best = d.groupBy("repository_name", "project_url").agg(
        F.min(F.struct("fetched_at", "response_seq", "hit_pos", "title")).alias("b")
    ).select("repository_name", "project_url", "b.*")
    cols = ["repository_name", "project_url", "response_seq", "hit_pos", "fetched_at", "title"]
    assert _rows(first, cols) == _rows(best, cols)
    alerts = spark.read.parquet(f"{scratch_dir}/alerts")
    assert alerts.filter("kind = 'first'").groupBy("repository_name", "project_url").count().filter("count > 1").count() == 0
    # Older sightings arrive in later batches here, so corrections must appear,
    # and every dataset has exactly one first alert.
    assert alerts.filter("kind = 'correction'").count() > 0
    assert alerts.filter("kind = 'first'").count() == best.count()


def test_harvest_counts_stream_restarts_without_double_counting(spark, sf001, scratch_dir):
    paths = _split(f"{sf001}/responses.parquet", f"{scratch_dir}/all", 4, reverse=True)
    import shutil, os

    os.makedirs(f"{scratch_dir}/in")
    for p in paths[:2]:
        shutil.copy(p, f"{scratch_dir}/in/")
    sj.harvest_counts_stream(read_stream(spark, f"{scratch_dir}/in", RESPONSES, max_files=1), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    # Run again with nothing new (a restart), then after the rest arrives.
    sj.harvest_counts_stream(read_stream(spark, f"{scratch_dir}/in", RESPONSES, max_files=1), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for p in paths[2:]:
        shutil.copy(p, f"{scratch_dir}/in/")
    sj.harvest_counts_stream(read_stream(spark, f"{scratch_dir}/in", RESPONSES, max_files=1), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = sj.harvest_counts_result(spark, f"{scratch_dir}/out")
    expected = harvest_counts(triage_responses(read_table(spark, sf001, "responses")))
    cols = ["level", "repository_name", "query_string", "records"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_catalog_append_is_idempotent(spark, sf001, scratch_dir):
    stored = {n: read_table(spark, sf001, n) for n in ("projects", "project_licenses", "project_files", "project_keywords", "person_role")}
    hits = read_table(spark, sf001, "hit_records")
    divisions = read_table(spark, sf001, "divisions")
    first = append_hits(spark, stored, hits, divisions, f"{scratch_dir}/cat")
    n_stored = stored["projects"].count()
    n_hits = feed.distinct_hits(hits).count()
    assert first["projects"].count() == n_stored + n_hits
    max_stored = stored["projects"].agg(F.max("id")).first()[0]
    new_ids = sorted(r.id for r in first["projects"].filter(F.col("id") > max_stored).collect())
    assert new_ids == list(range(max_stored + 1, max_stored + n_hits + 1))
    again = append_hits(spark, stored, hits, divisions, f"{scratch_dir}/cat")
    assert again["projects"].count() == n_stored + n_hits
    for name in ("project_files", "project_keywords", "person_role", "project_licenses"):
        ids = again[name].select("id")
        assert ids.count() == ids.distinct().count()


def test_merge_latest_versions_any_order(spark, sf001, scratch_dir):
    hits = read_table(spark, sf001, "hit_records")
    early = hits.filter(F.col("response_seq") % 2 == 0)
    late = hits.filter(F.col("response_seq") % 2 == 1)
    merge_latest_versions(spark, late, f"{scratch_dir}/a")
    merge_latest_versions(spark, early, f"{scratch_dir}/a")
    got = merge_latest_versions(spark, early, f"{scratch_dir}/a")
    expected = feed.latest_dataset_versions(hits)
    cols = ["repository_name", "project_url", "response_seq", "hit_pos", "n_fetches"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_harvest_stream_matches_batch_harvest(spark, sf001, scratch_dir):
    from harvestkit.plans.harvest import harvest_catalog

    _split(f"{sf001}/responses.parquet", f"{scratch_dir}/in", 3, reverse=True)
    divisions = read_table(spark, sf001, "divisions")
    sj.harvest_stream(
        read_stream(spark, f"{scratch_dir}/in", RESPONSES, max_files=1), f"{scratch_dir}/store", f"{scratch_dir}/ck",
        divisions=divisions, catalog_root=f"{scratch_dir}/catalog", refresh_every=1,
    )
    streamed = sj.harvest_stream_catalog(spark, f"{scratch_dir}/store", divisions)
    batch = harvest_catalog(read_table(spark, sf001, "responses"), divisions)
    cols = ["id", "title", "type", "primary_class", "secondary_class", "download_date"]
    assert _rows(streamed["projects"], cols) == _rows(batch["projects"], cols)
    fcols = ["id", "project_id", "file_name"]
    assert _rows(streamed["project_files"], fcols) == _rows(batch["project_files"], fcols)
    assert sj.stream_quarantine(spark, f"{scratch_dir}/store").count() == batch["quarantine"].count()
    from harvestkit.sources.catalog_io import latest_version, read_catalog

    published = read_catalog(spark, latest_version(spark, f"{scratch_dir}/catalog"))["projects"]
    assert _rows(published, cols) == _rows(batch["projects"], cols)


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, scratch_dir):
    from harvestkit import jobs

    spark.read.parquet(f"{sf001}/responses.parquet").repartition(4).write.parquet(f"{scratch_dir}/responses.parquet")
    counts = [sorted(map(tuple, jobs.stream_harvest_counts(spark, d).collect()), key=str) for d in (sf001, scratch_dir)]
    assert counts[0] and counts[0] == counts[1]


def test_a_hit_thirty_days_late_still_counts(spark, scratch_dir):
    from datetime import datetime

    rows = [(1, datetime(2024, 3, 31, 23)), (2, datetime(2024, 3, 31, 1)), (3, datetime(2024, 3, 1, 3)), (3, datetime(2024, 3, 1, 3))]
    for k, (seq, at) in enumerate(rows):
        row = dict.fromkeys(RECORDS.fieldNames()) | {"response_seq": seq, "hit_pos": 0, "fetched_at": at, "repository_name": "r"}
        part = spark.createDataFrame([tuple(row[f] for f in RECORDS.fieldNames())], RECORDS)
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        sj.daily_hit_counts_stream(read_stream(spark, f"{scratch_dir}/in", RECORDS, max_files=1), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    found = {str(r.day): r.n_hits for r in sj.daily_hit_counts_result(spark, f"{scratch_dir}/out").collect()}
    assert found == {"2024-03-31": 2, "2024-03-01": 1}
