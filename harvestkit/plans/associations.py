"""Keyword sets that point to one industry division."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.text import clean_keywords
from harvestkit.plans.learning import review_targets


def reviewed_keywords(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """(project_url, target, keywords): each reviewed dataset's division and the
    distinct cleaned keywords of its latest hit."""
    latest = F.max(F.struct("fetched_at", "response_seq", "hit_pos", "keywords_raw"))["keywords_raw"]
    shown = hits.filter(F.col("project_url").isNotNull()).groupBy("project_url").agg(latest.alias("raw"))
    return shown.join(review_targets(reviews), "project_url").select(
        "project_url", "target", F.coalesce(F.array_distinct(clean_keywords("raw")), F.array()).cast("array<string>").alias("keywords")
    )


def _subsets(level: DataFrame) -> DataFrame:
    """Each set of a level with every part that lacks one keyword."""
    without = F.transform("keywords", lambda k: F.filter("keywords", lambda other: other != k))
    return level.select("keywords", "target", F.explode(without).alias("part"))


def keyword_division_rules(
    hits: DataFrame, reviews: DataFrame, min_datasets: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Keyword sets whose datasets mostly share one reviewed division.

    Sets grow by one keyword per round.  A set that has exactly the datasets of
    one of its parts, or whose datasets all share a division, is not extended:
    every larger set would have a part with the same or a higher confidence.  So
    long keyword lists that several datasets repeat cost one set per round and
    keyword, not one per combination.
    """
    data = reviewed_keywords(hits, reviews).checkpoint()
    total = data.count()
    shares = data.groupBy("target").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("share"))
    items = data.select("project_url", "target", F.explode("keywords").alias("keyword"))
    members = items.select("project_url", "target", F.array("keyword").alias("keywords"))
    rules, before = None, None
    while True:
        counts = members.groupBy("keywords", "target").agg(F.count(F.lit(1)).alias("n_both"))
        sizes = counts.groupBy("keywords").agg(F.sum("n_both").alias("n_set"), F.max("n_both").alias("most"))
        level = counts.filter(F.col("n_both") >= min_datasets).join(sizes, "keywords")
        level = level.withColumn("confidence", F.col("n_both") / F.col("n_set"))
        if before is None:
            level = level.withColumn("part_best", F.lit(0.0))
        else:
            parts = before.select(F.col("keywords").alias("part"), "target", "best", F.col("n_set").alias("part_set"))
            known = _subsets(level).join(parts, ["part", "target"]).groupBy("keywords", "target").agg(
                F.count(F.lit(1)).alias("parts"), F.max("best").alias("part_best"), F.min("part_set").alias("part_set")
            )
            # A part that was not extended rules out the sets around it.
            level = level.join(known, ["keywords", "target"]).filter(
                (F.col("parts") == F.size("keywords")) & (F.col("n_set") < F.col("part_set"))
            )
        level = level.withColumn("best", F.greatest("confidence", "part_best"))
        level = level.select("keywords", "target", "n_set", "n_both", "most", "confidence", "part_best", "best").checkpoint()
        found = level.filter((F.col("confidence") > min_confidence) & (F.col("confidence") > F.col("part_best")))
        open_sets = level.filter("most < n_set").select("keywords").distinct()
        if before is None:
            single = open_sets.select(F.col("keywords")[0].alias("keyword"))
            items = items.join(single, "keyword", "left_semi").drop("target").checkpoint()
        rules = found if rules is None else rules.unionByName(found)
        before = level.filter("most < n_set")
        if before.isEmpty():
            break
        members = (
            members.join(open_sets, "keywords", "left_semi")
            .join(items, "project_url")
            .filter(F.col("keyword") > F.element_at("keywords", -1))
            .select("project_url", "target", F.array_append("keywords", F.col("keyword")).alias("keywords"))
            .checkpoint()
        )
    return rules.join(F.broadcast(shares), "target").select(
        "keywords",
        F.col("target").alias("division_code"),
        "n_set",
        "n_both",
        "confidence",
        (F.col("confidence") / F.col("share")).alias("lift"),
    )
