"""What the next harvest should ask for: requests to repeat, and search terms by use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.sources.adapters import needed_listings
from harvestkit.sources.responses import triage_responses

PLAN_COLUMNS = [
    "kind", "repository_name", "query_string", "page", "listing_key", "n_tries", "last_outcome", "last_tried",
]


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Searches and listings without a current usable response.

    These are the requests whose latest response is not ok, and the listings
    that a found dataset needs but that were never asked for.
    """
    triaged = triage_responses(responses)
    is_search, is_listing = F.col("kind") == "search", F.col("kind") == "listing"
    request = [
        "kind",
        "repository_name",
        F.when(is_search, F.col("query_string")).alias("query_string"),
        F.when(is_search, F.col("page")).alias("page"),
        F.when(is_listing, F.col("listing_key")).alias("listing_key"),
    ]
    tried = (
        triaged.filter(is_search | (is_listing & (F.col("listing_key") != "")))
        .groupBy(*request)
        .agg(F.count(F.lit(1)).alias("n_tries"), F.max(F.struct("fetched_at", "response_seq", "outcome")).alias("last"))
        .filter(F.col("last.outcome") != "ok")
        .withColumn("last_outcome", F.col("last.outcome"))
        .withColumn("last_tried", F.col("last.fetched_at"))
    )
    asked = responses.filter(is_listing).select("repository_name", "listing_key").distinct()
    never = (
        needed_listings(triaged)
        .distinct()
        .join(asked, ["repository_name", "listing_key"], "left_anti")
        .select(
            F.lit("listing").alias("kind"),
            "repository_name",
            F.lit(None).cast("string").alias("query_string"),
            F.lit(None).cast("int").alias("page"),
            "listing_key",
            F.lit(0).cast("long").alias("n_tries"),
            F.lit(None).cast("string").alias("last_outcome"),
            F.lit(None).cast("timestamp_ntz").alias("last_tried"),
        )
    )
    return tried.select(*PLAN_COLUMNS).unionByName(never)


def _gains_by_term(groups: DataFrame) -> DataFrame:
    """Datasets that each search term adds when the most productive goes first.

    ``groups`` has (repository_name, terms, n): n datasets that exactly these
    terms find.  A term that leads in every group it belongs to is chosen before
    any term it shares datasets with, so its gain is final.  Each round settles
    all such terms of all repositories together and drops the groups they cover.
    """
    site = "repository_name"
    settled = None
    while True:
        members = groups.withColumn("term", F.explode("terms"))
        gains = members.groupBy(site, "term").agg(F.sum("n").alias("n_new"))
        ranked = members.join(gains, [site, "term"])
        leads = ranked.groupBy(site, "terms", "n").agg(F.min(F.struct((-F.col("n_new")).alias("less"), "term")).alias("lead"))
        leads = leads.select(site, "terms", "n", F.col("lead.term").alias("lead")).checkpoint(eager=True)
        won = (
            ranked.join(leads.select(site, "terms", "lead"), [site, "terms"])
            .groupBy(site, "term", "n_new")
            .agg(F.bool_and(F.col("term") == F.col("lead")).alias("wins"))
            .filter("wins")
            .drop("wins")
        )
        settled = (won if settled is None else settled.unionByName(won)).checkpoint(eager=True)
        covered = settled.select(site, F.col("term").alias("lead"))
        groups = leads.join(covered, [site, "lead"], "left_anti").select(site, "terms", "n").checkpoint(eager=True)
        if groups.isEmpty():
            return settled


def search_term_plan(hits: DataFrame) -> DataFrame:
    """Each repository's search terms, ordered by the further datasets they bring.

    Datasets found by the same terms are counted as one group, so the rounds
    handle term combinations instead of datasets.  Gains fall along the order,
    hence sorting by gain, then term, gives the order of choice.
    """
    site, term = "repository_name", "query_string"
    found = hits.select(site, term, F.when(F.col("project_url") != "", F.col("project_url")).alias("url")).distinct()
    found = found.checkpoint(eager=True)
    groups = (
        found.filter(F.col("url").isNotNull())
        .groupBy(site, "url")
        .agg(F.array_sort(F.collect_list(term)).alias("terms"))
        .groupBy(site, "terms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    gains = _gains_by_term(groups.checkpoint(eager=True)).withColumnRenamed("term", term)
    terms = found.groupBy(site, term).agg(F.count("url").alias("n_datasets")).join(gains, [site, term], "left")
    terms = terms.withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
    order = Window.partitionBy(site).orderBy(F.desc("n_new"), term)
    so_far = F.sum("n_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n_new").over(Window.partitionBy(site))
    return terms.select(
        site,
        term,
        F.row_number().over(order).alias("term_rank"),
        "n_datasets",
        "n_new",
        F.when(total > 0, so_far / total).alias("covered"),
    )
