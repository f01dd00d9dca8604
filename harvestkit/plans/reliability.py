"""How far human reviews can be trusted, and what the reviewers saw."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.plans.catalog import HIT_KEY
from harvestkit.plans.reviews import latest_reviewer_labels
from harvestkit.session import ship_by_value

ship_by_value(sys.modules[__name__])

# Up to so many different combinations of labels are worked on in one place.
LOCAL_PATTERNS = 50_000
PATTERN = "n bigint, labels array<int>, reviewers array<int>"


def _flat(patterns: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Counts, and the pattern, label and reviewer of every vote."""
    row = np.repeat(np.arange(len(patterns)), [len(x) for x in patterns["labels"]])
    return patterns["n"].to_numpy(), row, np.concatenate(patterns["labels"].tolist()), np.concatenate(patterns["reviewers"].tolist())


def division_chances(row: np.ndarray, label: np.ndarray, reviewer: np.ndarray, size: int, model) -> np.ndarray:
    """Each pattern's probability of each division; without a model, the divisions' share of its votes."""
    frequency, errors = model if model else (None, None)
    if errors is None:
        votes = np.zeros((row[-1] + 1, size))
        np.add.at(votes, (row, label), 1)
        return votes / votes.sum(1, keepdims=True)
    odds = np.tile(np.log(frequency), (row[-1] + 1, 1))
    if size > 1:
        np.add.at(odds, (row, label), np.log((1 - errors) * (size - 1) / errors)[reviewer])
    odds = np.exp(odds - odds.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def _sums(patterns: pd.DataFrame, n_labels: int, n_reviewers: int, model) -> np.ndarray:
    """Expected datasets per division, then expected wrong votes per reviewer."""
    n, row, label, reviewer = _flat(patterns)
    chances = division_chances(row, label, reviewer, n_labels, model)
    wrong = np.bincount(reviewer, n[row] * (1 - chances[row, label]), n_reviewers)
    return np.append(n @ chances, wrong)


def _distributed_sums(patterns: DataFrame, n_labels: int, n_reviewers: int, model) -> np.ndarray:
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sums = _sums(b, n_labels, n_reviewers, model)
            yield pd.DataFrame({"place": np.arange(len(sums)), "total": sums})

    sums = patterns.mapInPandas(of_batches, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("place").collect()])


def reviewer_reliability(reviews: DataFrame, tolerance: float = 1e-7) -> tuple[DataFrame, DataFrame]:
    """(reviewer, n_labels, error_rate), and (project_url, division_code, probability).

    A reviewer gives the true division with probability 1 - e and each other one
    with equal shares of e.  Expectation-maximisation estimates every e, how
    frequent each division is and each dataset's likeliest division, until no e
    changes by more than ``tolerance``.  Datasets with the same votes are counted
    together, so a round handles different combinations of votes, not datasets.
    Only one number per reviewer and division reaches the driver, and up to
    :data:`LOCAL_PATTERNS` combinations with their counts.
    """
    spark = reviews.sparkSession
    votes = latest_reviewer_labels(reviews).checkpoint()
    labels = [r[0] for r in votes.select("label").distinct().orderBy("label").collect()]
    per_reviewer = votes.groupBy("reviewer").agg(F.count(F.lit(1)).alias("n")).orderBy("reviewer").collect()
    rates, truths = "reviewer string, n_labels bigint, error_rate double", "project_url string, division_code string, probability double"
    if not labels:
        return spark.createDataFrame([], rates), spark.createDataFrame([], truths)
    numbers = [
        spark.createDataFrame(list(enumerate(names)), f"{c}_no int, {c} string")
        for c, names in (("label", labels), ("reviewer", [r["reviewer"] for r in per_reviewer]))
    ]
    coded = votes.join(F.broadcast(numbers[0]), "label").join(F.broadcast(numbers[1]), "reviewer")
    datasets = coded.groupBy("project_url").agg(F.sort_array(F.collect_list(F.struct("label_no", "reviewer_no"))).alias("votes"))
    datasets = datasets.select("project_url", F.col("votes.label_no").alias("labels"), F.col("votes.reviewer_no").alias("reviewers")).checkpoint()
    patterns = datasets.groupBy("labels", "reviewers").agg(F.count(F.lit(1)).alias("n")).select("n", "labels", "reviewers").checkpoint()
    given = np.array([r["n"] for r in per_reviewer])
    sizes = len(labels), len(given)
    few = patterns.count() <= LOCAL_PATTERNS
    held = patterns.toPandas() if few else patterns
    sums = _sums if few else _distributed_sums
    model, before = None, None
    while True:
        found = sums(held, *sizes, model)
        frequency, errors = found[: sizes[0]] / found[: sizes[0]].sum(), (1 + found[sizes[0] :]) / (2 + given)
        if before is not None and np.abs(errors - before).max() <= tolerance:
            break
        model, before = (frequency, errors), errors

    def likeliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            _, row, label, reviewer = _flat(b.assign(n=1))
            chances = division_chances(row, label, reviewer, sizes[0], model)
            best = chances.argmax(1)
            yield pd.DataFrame({"url": b["project_url"], "code": [labels[k] for k in best], "p": chances[np.arange(len(b)), best]})

    about = [(r["reviewer"], r["n"], float(e)) for r, e in zip(per_reviewer, errors)]
    return spark.createDataFrame(about, rates), datasets.mapInPandas(likeliest, "url string, code string, p double").toDF(
        "project_url", "division_code", "probability"
    )


def review_as_of(reviews: DataFrame, hits: DataFrame) -> DataFrame:
    """What each review's dataset showed when it was reviewed, and whether it has changed since.

    The hit seen is the latest one fetched by the time of the review.  Hits are
    first reduced to the last one of each dataset and hour; a review looks into
    its own hour and, if that has no earlier hit, at the last hour before it.  So
    a dataset that every search finds is spread over many tasks.
    """
    seen = F.struct("fetched_at", *HIT_KEY, "title", "file_names")
    at = ["project_url", "hour"]
    reviews = reviews.dropDuplicates(["review_id"]).select("review_id", "project_url", "reviewed_at")
    reviews = reviews.withColumn("hour", F.substring(F.col("reviewed_at").cast("string"), 1, 13))
    urls = reviews.filter("project_url != ''").select("project_url").distinct()
    hits = hits.join(urls, "project_url", "left_semi").select(
        "project_url", F.substring(F.col("fetched_at").cast("string"), 1, 13).alias("hour"), seen.alias("hit")
    )
    hits = hits.distinct().checkpoint()
    same_hour = reviews.join(hits, at).filter(F.col("hit.fetched_at") <= F.col("reviewed_at"))
    same_hour = same_hour.groupBy("review_id").agg(F.max("hit").alias("same_hour"))

    hours = hits.groupBy(*at).agg(F.max("hit").alias("last"))
    asked = reviews.select(*at).distinct().join(hours.select(*at), at, "left_anti").withColumn("last", F.lit(None).cast(hours.schema["last"].dataType))
    # Hits are ordered by time, so the greatest of all earlier hours is the latest.
    earlier = Window.partitionBy("project_url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.unionByName(asked).select(*at, F.max("last").over(earlier).alias("before"))
    newest = hours.groupBy("project_url").agg(F.max("last").alias("newest"))

    rows = reviews.join(same_hour, "review_id", "left").join(before, at, "left").join(newest, "project_url", "left")
    rows = rows.withColumn("hit", F.coalesce("same_hour", "before"))
    same = F.col("hit.title").eqNullSafe(F.col("newest.title")) & F.col("hit.file_names").eqNullSafe(F.col("newest.file_names"))
    return rows.select(
        "review_id",
        "project_url",
        "reviewed_at",
        *[F.col(f"hit.{c}").alias(c) for c in (*HIT_KEY, "fetched_at", "title", "file_names")],
        F.when(F.col("hit").isNotNull(), ~same).alias("outdated"),
    )
