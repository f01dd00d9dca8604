"""Relations between catalog entities: co-occurrence, graphs, near duplicates,
frequent keywords and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.operators.graph import membership_components, pagerank, undirected_edges
from harvestkit.operators.pairs import cooccurring_pairs
from harvestkit.operators.sampling import sample_per_group
from harvestkit.operators.similarity import jaccard_self_join
from harvestkit.operators.sketches import frequent_items
from harvestkit.plans.catalog import HIT_KEY, distinct_hits


def _named_people(people: DataFrame) -> DataFrame:
    return people.filter(F.col("name").isNotNull()).select("project_id", "name")


def coauthor_pairs(people: DataFrame) -> DataFrame:
    """Pairs of different creator names sharing projects, with the number of
    shared projects."""
    return cooccurring_pairs(_named_people(people), "name", "project_id").select(
        F.col("item_a").alias("name_a"), F.col("item_b").alias("name_b"), F.col("n_groups").alias("n_projects")
    )


def keyword_cooccurrence(keywords: DataFrame, min_projects: int = 2) -> DataFrame:
    """Pairs of different keywords found together on at least ``min_projects``
    projects."""
    return cooccurring_pairs(keywords, "keyword", "project_id", min_projects).select(
        F.col("item_a").alias("keyword_a"), F.col("item_b").alias("keyword_b"), F.col("n_groups").alias("n_projects")
    )


def creator_communities(people: DataFrame) -> DataFrame:
    """Connected communities of creators linked by shared projects: each
    name's community is the smallest name in it, with the community size."""
    members = _named_people(people).select(F.col("name").alias("node"), F.col("project_id").alias("group"))
    comp = membership_components(members)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("name"), F.col("component").alias("community"), "size")


def creator_rank(people: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every creator name in the co-authorship graph."""
    members = _named_people(people).select(F.col("name").alias("node"), F.col("project_id").alias("group"))
    edges = undirected_edges(members)
    ranks = pagerank(members.select("node"), edges, damping=damping)
    return ranks.select(F.col("node").alias("name"), "rank")


def dataset_clusters(hits: DataFrame) -> DataFrame:
    """Clusters of hits that are the same dataset: hits are linked through a
    shared DOI or a shared project URL, transitively.  Each hit gets the
    smallest (response_seq, hit_pos) of its cluster and the cluster size."""
    d = distinct_hits(hits.select(*HIT_KEY, "doi", "project_url"))
    node = F.struct("response_seq", "hit_pos")
    by_doi = d.filter(F.col("doi").isNotNull() & (F.col("doi") != "")).select(
        node.alias("node"), F.concat(F.lit("doi:"), "doi").alias("group")
    )
    by_url = d.filter(F.col("project_url").isNotNull() & (F.col("project_url") != "")).select(
        node.alias("node"), F.concat(F.lit("url:"), "project_url").alias("group")
    )
    comp = membership_components(by_doi.unionByName(by_url))
    # Hits with neither a DOI nor a URL are in no group: each is its own cluster.
    nodes = d.select(node.alias("node"))
    comp = nodes.join(comp, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node.response_seq").alias("response_seq"),
        F.col("node.hit_pos").alias("hit_pos"),
        F.col("component.response_seq").alias("cluster_seq"),
        F.col("component.hit_pos").alias("cluster_pos"),
        "cluster_size",
    )


# Split points for title words: anything that is not a letter or a decimal digit.
WORD_SPLIT = r"[^\p{L}\p{Nd}]+"


def title_words(title) -> F.Column:
    """Distinct lower-cased words of a title."""
    return F.array_distinct(F.filter(F.split(F.lower(title), WORD_SPLIT), lambda w: w != F.lit("")))


def near_duplicate_titles(projects: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of different titles whose word sets have Jaccard >= threshold."""
    titles = projects.select("title").filter(F.col("title").isNotNull()).distinct()
    sets = titles.select("title", title_words(F.col("title")).alias("words")).filter(F.size("words") >= min_words)
    return jaccard_self_join(sets, "title", "words", threshold).select(
        F.col("key_a").alias("title_a"), F.col("key_b").alias("title_b"), "jaccard"
    )


def approx_top_keywords(keywords: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Keywords holding at least ``min_share`` of all keyword rows, found with a
    bounded-memory summary, with estimated row counts."""
    return frequent_items(keywords.select("keyword"), "keyword", min_share).select(
        F.col("item").alias("keyword"), "est_rows"
    )


def review_sample(projects: DataFrame, k: int = 25, seed: int = 20240101) -> DataFrame:
    """Up to ``k`` projects per primary class, uniformly drawn with a seed."""
    return sample_per_group(projects.select("id", "primary_class"), "primary_class", "id", k, seed)


# -- expected-result SQL (DuckDB) for tests ------------------------------------------

COAUTHOR_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT project_id, name FROM person_role WHERE name IS NOT NULL)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_projects
FROM m a JOIN m b ON a.project_id = b.project_id AND a.name < b.name GROUP BY 1, 2
"""

KEYWORD_COOCCURRENCE_SQL = """
WITH m AS (SELECT DISTINCT project_id, keyword FROM project_keywords WHERE keyword IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_projects
FROM m a JOIN m b ON a.project_id = b.project_id AND a.keyword < b.keyword GROUP BY 1, 2 HAVING count(*) >= 2
"""
