"""Every query with expected-result SQL agrees with DuckDB on small and odd data."""

import pytest

from harvestkit import jobs
from harvestkit.plans.oracle import ORACLE_SQL
from oracle_compare import duckdb_rows, normalised, sort_key

ORDERED = {"classification_sheet"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, base)
    cols, expected = duckdb_rows(base, ORACLE_SQL[name])
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    got, expected = normalised(got), normalised(expected)
    if name not in ORDERED:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert got == expected
