"""Co-occurrence of items within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _members(members: DataFrame, item: str, group: str) -> DataFrame:
    return (
        members.select(F.col(group).alias("g"), F.col(item).alias("i"))
        .filter(F.col("g").isNotNull() & F.col("i").isNotNull())
        .distinct()
    )


def cooccurring_pairs(members: DataFrame, item: str, group: str, min_groups: int = 1) -> DataFrame:
    """Unordered pairs of different items sharing at least ``min_groups`` groups.

    Returns (item_a, item_b, n_groups) with item_a < item_b.  (group, item) is
    de-duplicated first, so an item repeated within a group neither pairs with
    itself nor counts twice.

    Items in fewer than ``min_groups`` groups can be in no pair and are left out.
    Groups that then hold the same items become one group that counts for all of
    them, so copies of a large group do not list its pairs again.  The self-join
    on the group can be split by adaptive execution.
    """
    m = _members(members, item, group)
    if min_groups > 1:
        common = m.groupBy("i").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_groups)
        m = m.join(common.select("i"), "i", "left_semi")
    sets = m.groupBy("g").agg(F.array_sort(F.collect_list("i")).alias("items")).filter(F.size("items") > 1)
    sets = sets.groupBy("items").agg(F.min("g").alias("g"), F.count(F.lit(1)).alias("n"))
    merged = sets.select("g", "n", F.explode("items").alias("item_a")).checkpoint(eager=True)
    other = merged.select("g", F.col("item_a").alias("item_b"))
    pairs = merged.join(other, "g").filter(F.col("item_a") < F.col("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_groups"))
    return counts.filter(F.col("n_groups") >= min_groups)
