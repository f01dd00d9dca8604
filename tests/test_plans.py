"""Plan shape: built-in expressions only, and no full-table single-partition step."""

import re

import pytest

from harvestkit import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["classification_sheet", "topic_classes", "project_types", "top_classes", "repository_overview", "top_keywords",
     "cross_term_duplicates", "latest_dataset_versions", "rule_review_agreement", "zenodo_records",
     "dataverse_records", "github_records", "harvest_counts"],
)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.type_distribution(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(set(s.split(",")) <= {"download_repository_folder", "type"} for s in
                         [re.sub(r"#\d+L?", "", x) for x in scans])
