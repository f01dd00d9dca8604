"""Checks for the alerts stream, license rows and the learned models."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from harvestkit import jobs
from harvestkit.sources.tables import read_table
from test_adapters_bruteforce import outcome


def test_blocked_source_alerts(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    blocked, total = Counter(), Counter()
    for r in rows:
        day = r["fetched_at"].replace(hour=0, minute=0, second=0, microsecond=0)
        total[(r["repository_name"], day)] += 1
        blocked[(r["repository_name"], day)] += outcome(r)[0] in ("http_error", "bot_challenge")
    want = {k: (blocked[k], total[k]) for k in total if blocked[k] >= 2}
    got = {(r.repository_name, r.window_start): (r.n_blocked, r.n_total) for r in jobs.blocked_source_alerts(spark, folder).collect()}
    assert got == want


def test_catalog_licenses(spark, data_dir):
    folder = f"{data_dir}/odd"
    uniq = {}
    for h in pq.read_table(f"{folder}/hit_records.parquet").to_pylist():
        uniq.setdefault((h["response_seq"], h["hit_pos"]), h)
    want = [(i, i, uniq[k]["license"] or "unknown") for i, k in enumerate(sorted(uniq), start=1)]
    got = [tuple(r) for r in jobs.catalog_licenses(spark, folder).orderBy("id").collect()]
    assert got == want
