"""Distributed union-find: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.session import ensure_checkpoint_dir


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash: equal before and after a round that changed nothing."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of a link, root being the smallest node reachable.

    Every round hangs a node's larger neighbours, then its smaller ones, under
    the smallest node it knows, so trees flatten in a logarithmic number of
    rounds and the number of links never grows.  The minima are partial
    aggregations and the joins can be split by adaptive execution, so a node
    with a third of all links does not gather them in one task.  Each round is
    checkpointed to the shared folder.  Links to null and from a node to itself
    are ignored; repeated links count once; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = (
            both.join(lowest, "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct()
        )
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u")
        links = (
            smaller.select("u", F.col("low").alias("v"))
            .union(smaller.select(F.col("v").alias("u"), F.col("low").alias("v")))
            .filter(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
