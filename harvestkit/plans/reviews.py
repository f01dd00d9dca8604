"""Human review labels: normalisation, agreement, conflicts and rule quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.classify import class_label, division_labels
from harvestkit.functions.text import strip_unicode_space
from harvestkit.operators.joins import broadcast_if_small
from harvestkit.plans.catalog import distinct_hits, prepare_records, with_topic_codes


def review_label(code) -> F.Column:
    """Division code without surrounding white space, one digit padded to two."""
    trimmed = strip_unicode_space(code)
    return F.when(trimmed.rlike("^[0-9]$"), F.concat(F.lit("0"), trimmed)).otherwise(trimmed)


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews (by review_id) with a non-null normalised ``label``."""
    return (
        reviews.dropDuplicates(["review_id"])
        .filter(F.col("division_code").isNotNull())
        .withColumn("label", review_label(F.col("division_code")))
    )


def class_labels(reviews: DataFrame, divisions: DataFrame) -> DataFrame:
    """Class label of every reviewed code, looked up exactly (no trimming)."""
    labels = broadcast_if_small(division_labels(divisions))
    joined = reviews.join(labels, reviews["division_code"] == labels["division_code"], "left")
    return joined.select("review_id", reviews["division_code"], class_label(reviews["division_code"], "known_label").alias("label"))


def latest_reviewer_labels(reviews: DataFrame) -> DataFrame:
    """Each reviewer's latest label per dataset (reviewed_at, then review_id)."""
    return (
        labelled_reviews(reviews)
        .groupBy("project_url", "reviewer")
        .agg(F.max(F.struct("reviewed_at", "review_id", "label")).alias("l"))
        .select("project_url", "reviewer", F.col("l.label").alias("label"))
    )


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per pair of reviewers: datasets both labelled, and how many agree."""
    latest = latest_reviewer_labels(reviews)
    a = latest.select("project_url", F.col("reviewer").alias("reviewer_a"), F.col("label").alias("label_a"))
    b = latest.select("project_url", F.col("reviewer").alias("reviewer_b"), F.col("label").alias("label_b"))
    pairs = a.join(b, "project_url").filter(F.col("reviewer_a") < F.col("reviewer_b"))
    return pairs.groupBy("reviewer_a", "reviewer_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.count_if(F.col("label_a") == F.col("label_b")).alias("n_agree")
    )


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Datasets with at least two different review labels."""
    return (
        labelled_reviews(reviews)
        .groupBy("project_url")
        .agg(F.count_distinct("review_id").alias("n_reviews"), F.array_sort(F.collect_set("label")).alias("labels"))
        .filter(F.size("labels") >= 2)
    )


def rule_review_agreement(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Precision and recall of the topic rules' primary code against review
    labels, per code.

    A pair is one review with one distinct hit of the same dataset.  Pairs are
    never listed: reviews and hits are counted per (dataset, code) first, and
    the pair counts are products of those counts, so a dataset with many hits
    and many reviews costs two small rows instead of their product.
    """
    hit_codes = (
        with_topic_codes(prepare_records(distinct_hits(hits.filter(F.col("project_url").isNotNull()))))
        .select("project_url", "primary_code")
        .checkpoint(eager=True)
    )
    per_url_code = hit_codes.groupBy("project_url", F.col("primary_code").alias("code")).agg(
        F.count(F.lit(1)).alias("h")
    )
    per_url_hits = per_url_code.groupBy("project_url").agg(F.sum("h").alias("h_all"))
    rev = labelled_reviews(reviews)
    per_url_label = rev.groupBy("project_url", F.col("label").alias("code")).agg(F.count(F.lit(1)).alias("r"))
    per_url_reviews = per_url_label.groupBy("project_url").agg(F.sum("r").alias("r_all"))

    labelled = (
        per_url_label.join(per_url_hits, "project_url")
        .groupBy("code")
        .agg(F.sum(F.col("r") * F.col("h_all")).alias("n_labelled"))
    )
    predicted = (
        per_url_code.join(per_url_reviews, "project_url")
        .groupBy("code")
        .agg(F.sum(F.col("h") * F.col("r_all")).alias("n_predicted"))
    )
    both = (
        per_url_code.join(per_url_label, ["project_url", "code"])
        .groupBy("code")
        .agg(F.sum(F.col("h") * F.col("r")).alias("n_both"))
    )
    codes_seen = rev.select(F.col("label").alias("code")).union(predicted.select("code")).distinct()
    out = codes_seen.join(labelled, "code", "left").join(predicted, "code", "left").join(both, "code", "left")
    n_l = F.coalesce("n_labelled", F.lit(0)).cast("long")
    n_p = F.coalesce("n_predicted", F.lit(0)).cast("long")
    n_b = F.coalesce("n_both", F.lit(0)).cast("long")
    return out.select(
        "code",
        n_l.alias("n_labelled"),
        n_p.alias("n_predicted"),
        n_b.alias("n_both"),
        F.when(n_p > 0, n_b / n_p).alias("precision"),
        F.when(n_l > 0, n_b / n_l).alias("recall"),
    )


# -- expected-result SQL (DuckDB) for tests ------------------------------------------

_LABELLED = """(SELECT DISTINCT ON (review_id) review_id, project_url, reviewer, reviewed_at,
       CASE WHEN regexp_matches(trim(division_code), '^[0-9]$') THEN '0' || trim(division_code) ELSE trim(division_code) END AS label
       FROM reviewed_classes WHERE division_code IS NOT NULL)"""

REVIEW_CONFLICTS_SQL = f"""
SELECT project_url, count(DISTINCT review_id) AS n_reviews, list_sort(list(DISTINCT label)) AS labels
FROM {_LABELLED} r GROUP BY 1 HAVING count(DISTINCT label) >= 2
"""

REVIEWER_AGREEMENT_SQL = f"""
WITH l AS (SELECT project_url, reviewer, arg_max(label, (reviewed_at, review_id)) AS label
           FROM {_LABELLED} r GROUP BY 1, 2)
SELECT a.reviewer AS reviewer_a, b.reviewer AS reviewer_b, count(*) AS n_shared,
       count(*) FILTER (WHERE a.label = b.label) AS n_agree
FROM l a JOIN l b ON a.project_url = b.project_url AND a.reviewer < b.reviewer GROUP BY 1, 2
"""

CLASS_LABELS_SQL = """
SELECT r.review_id, r.division_code,
       CASE WHEN r.division_code IS NULL THEN NULL
            WHEN d.division_code IS NOT NULL THEN 'Sec ' || d.section || ' / Div ' || d.division_code || ' - ' || d.division_name
            ELSE 'Div ' || r.division_code || ' - Unknown' END AS label
FROM reviewed_classes r LEFT JOIN divisions d ON d.division_code = r.division_code
"""
