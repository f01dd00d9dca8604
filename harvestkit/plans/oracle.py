"""DuckDB statements stating what some queries return, keyed by query name.

Each statement lives beside the function it describes; this module only
collects them for the test-suite.
"""

from __future__ import annotations

from harvestkit.plans import feed, relations, reports, reviews

ORACLE_SQL: dict[str, str] = {
    "catalog_summary": reports.CATALOG_SUMMARY_SQL,
    "type_distribution": reports.TYPE_DISTRIBUTION_SQL,
    "repository_list": reports.REPOSITORY_LIST_SQL,
    "class_histogram": reports.CLASS_HISTOGRAM_SQL,
    "dominant_class": reports.DOMINANT_CLASS_SQL,
    "repository_overview": reports.REPOSITORY_OVERVIEW_SQL,
    "repository_findings": reports.REPOSITORY_FINDINGS_SQL,
    "top_classes": reports.TOP_CLASSES_SQL,
    "keyword_frequencies": reports.KEYWORD_FREQUENCIES_SQL,
    "top_keywords": reports.TOP_KEYWORDS_SQL,
    "license_distribution": reports.LICENSE_DISTRIBUTION_SQL,
    "file_type_distribution": reports.FILE_TYPE_DISTRIBUTION_SQL,
    "creator_productivity": reports.CREATOR_PRODUCTIVITY_SQL,
    "upload_year_trend": reports.UPLOAD_YEAR_TREND_SQL,
    "term_yield": reports.TERM_YIELD_SQL,
    "division_coverage": reports.DIVISION_COVERAGE_SQL,
    "files_per_project": reports.FILES_PER_PROJECT_SQL,
    "class_cooccurrence": reports.CLASS_COOCCURRENCE_SQL,
    "analysis_software_share": reports.ANALYSIS_SOFTWARE_SHARE_SQL,
    "placeholder_file_share": reports.PLACEHOLDER_FILE_SHARE_SQL,
    "language_distribution": reports.LANGUAGE_DISTRIBUTION_SQL,
    "catalog_orphans": reports.CATALOG_ORPHANS_SQL,
    "classification_sheet": reports.CLASSIFICATION_SHEET_SQL,
    "keyword_trends": reports.KEYWORD_TRENDS_SQL,
    "repository_overlap": reports.REPOSITORY_OVERLAP_SQL,
    "cross_term_duplicates": feed.CROSS_TERM_DUPLICATES_SQL,
    "harvest_freshness": feed.HARVEST_FRESHNESS_SQL,
    "missing_field_profile": feed.MISSING_FIELD_PROFILE_SQL,
    "monthly_harvest_volume": feed.MONTHLY_HARVEST_VOLUME_SQL,
    "doi_url_conflicts": feed.DOI_URL_CONFLICTS_SQL,
    "new_datasets": feed.NEW_DATASETS_SQL,
    "vanished_datasets": feed.VANISHED_DATASETS_SQL,
    "review_conflicts": reviews.REVIEW_CONFLICTS_SQL,
    "reviewer_agreement": reviews.REVIEWER_AGREEMENT_SQL,
    "class_labels": reviews.CLASS_LABELS_SQL,
    "coauthor_pairs": relations.COAUTHOR_PAIRS_SQL,
    "keyword_cooccurrence": relations.KEYWORD_COOCCURRENCE_SQL,
}
