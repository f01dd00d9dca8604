"""Graph operators on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point.  Every iteration's
state is checkpointed to the shared checkpoint folder, so the lineage stays
one iteration long and a lost executor re-reads the last state instead of
recomputing every earlier iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _advance(new: DataFrame) -> DataFrame:
    """The next loop state, checkpointed so the plan stays one iteration deep
    (a deeper plan makes every later iteration slower to analyse)."""
    return new.checkpoint(eager=True)


def _sorted_join(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting.  A broadcast in every iteration would send
    the nodes through the driver as many times."""
    return df.hint("merge")


def membership_components(members: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Connected components of a membership graph.

    ``members`` has columns (node, group): a node belongs to a group, and all
    nodes of one group are connected.  Returns (node, component) where the
    component is the smallest node of its connected component, following links
    to any length.

    The graph is never expanded into node pairs: labels alternate between
    nodes and groups (each group takes the smallest label of its nodes, each
    node the smallest label of its groups), which is min-label propagation on
    the bipartite node-group graph.  Each round also jumps pointers (a node
    takes the label of its label, which lies in the same component), so long
    chains collapse in a logarithmic number of rounds.  Group-side minima are
    partial aggregations, so a group holding a third of all nodes does not
    gather them in one task.  Rounds run until no label changes; with
    ``max_iter`` set, not converging by then raises instead of returning
    unfinished components.
    """
    edges = members.select("node", "group").filter(F.col("node").isNotNull() & F.col("group").isNotNull())
    edges = edges.distinct().checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        group_min = edges.join(_sorted_join(labels), "node").groupBy("group").agg(F.min("label").alias("glabel"))
        node_min = edges.join(_sorted_join(group_min), "group").groupBy("node").agg(F.min("glabel").alias("nlabel"))
        hop = labels.join(_sorted_join(node_min), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "nlabel").alias("hop")
        )
        parents = hop.select(F.col("node").alias("parent"), F.col("hop").alias("parent_label"))
        jumped = hop.join(_sorted_join(parents), hop["hop"] == parents["parent"], "left").select(
            "node", F.least("hop", "parent_label").alias("label"), "old"
        )
        updated = _advance(jumped.withColumn("changed", F.col("label") < F.col("old")).drop("old"))
        n_changed = updated.filter("changed").count()
        labels = updated.drop("changed")
        if n_changed == 0:
            break
        if max_iter is not None and rounds >= max_iter:
            raise RuntimeError(f"components did not converge in {max_iter} rounds")
    return labels.withColumnRenamed("label", "component")


def undirected_edges(members: DataFrame) -> DataFrame:
    """(src, dst) in both directions for every two different nodes sharing a
    group, each pair once.  Output size is the number of linked pairs."""
    m = members.select("node", "group").filter(F.col("node").isNotNull() & F.col("group").isNotNull()).distinct()
    a = m.select(F.col("group"), F.col("node").alias("src"))
    b = m.select(F.col("group"), F.col("node").alias("dst"))
    return a.join(b, "group").filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank over ``nodes`` (column node) and directed ``edges`` (src, dst).

    rank(v) = (1 - d) / N + d * (sum over in-neighbours u of rank(u) / outdeg(u)
    + mass of nodes without out-edges / N).  Iterates until the L1 change of
    the rank vector is below ``tol``.  Ranks sum to 1.  Each iteration is one
    join, one aggregation and one Spark job, which also yields the next
    iteration's dangling mass.
    """
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
    weighted = weighted.checkpoint(eager=True)
    has_out = out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (
        nodes.withColumn("rank", F.lit(1.0 / n))
        .join(has_out, "node", "left")
        .fillna(False, ["has_out"])
        .checkpoint(eager=True)
    )
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        incoming = (
            weighted.join(_sorted_join(ranks.select(F.col("node").alias("src"), "rank")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inc"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(_sorted_join(incoming), "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        new = _advance(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(~F.col("has_out"), F.col("rank")))
        ).first()
        delta, dangling = stats[0] or 0.0, stats[1] or 0.0
        ranks = new.drop("old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not converge in {max_iter} rounds")
