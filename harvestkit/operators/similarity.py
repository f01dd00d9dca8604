"""Exact set-similarity self-join (Jaccard) by shared groups of rare tokens.

If two sets have Jaccard similarity >= t, each lacks at most ``|s| - ceil(t * |s|)``
of its tokens in the other.  When every set lists its tokens in one global order
(rarest first), the first m common tokens are therefore among the first
``|s| - ceil(t * |s|) + m`` tokens of both.  Sets are candidates if they agree in
such a group of m tokens; the exact Jaccard decides.  No pair is missed.  Few sets
agree in five tokens by chance, even when all words are common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two sets, the larger with up to so many tokens, are found by so many common ones:
# large sets would have too many groups of five.
GROUP_SIZES = {20: 5, 100: 3, (1 << 31) - 1: 1}
# So that t * n on an exact integer is not rounded up.
EPS = 1e-9


def _groups(tokens: Column, least: Column, most: int) -> Column:
    """All groups of ``most`` tokens, and of fewer but at least ``least``, in the order of ``tokens``."""
    places = F.transform(tokens, lambda _, i: i + 1)
    grown, found = F.transform(places, lambda i: F.array(i)), []
    for size in range(1, most + 1):
        if size > 1:
            grown = F.flatten(
                F.transform(
                    grown,
                    lambda g: F.transform(
                        F.slice(places, F.element_at(g, -1) + 1, F.size(places)), lambda i: F.concat(g, F.array(i))
                    ),
                )
            )
        found.append(grown if size == most else F.when(least <= size, grown).otherwise(F.array().cast("array<array<int>>")))
    return F.transform(F.concat(*found), lambda g: F.xxhash64(F.transform(g, lambda i: F.element_at(tokens, i))))


def jaccard_self_join(sets: DataFrame, key: str, tokens: str, threshold: float) -> DataFrame:
    """Pairs (key_a < key_b) of rows whose token sets have Jaccard >= threshold.

    ``sets`` has one row per key with an array of distinct tokens.  Returns
    (key_a, key_b, jaccard).
    """
    s = sets.select(F.col(key).alias("k"), F.array_distinct(tokens).alias("toks")).filter(F.size("toks") > 0)
    # Hashes of 64 bits stand for the tokens: smaller, and faster to compare.
    exploded = s.select("k", F.explode("toks").alias("tok")).withColumn("tok", F.xxhash64("tok")).checkpoint(eager=True)
    freq = exploded.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ordered = exploded.join(freq, "tok").groupBy("k").agg(F.sort_array(F.collect_list(F.struct("df", "tok"))).alias("ord"))
    ordered = ordered.select("k", F.col("ord.tok").alias("toks"), F.size("ord").alias("n"))
    ordered = ordered.withColumn("least", F.ceil(F.col("n") * threshold - EPS).cast("int")).checkpoint(eager=True)

    none = F.array().cast("array<bigint>")
    groups, above = [], 0
    for upto, size in GROUP_SIZES.items():
        # A smaller set may be similar to one of these sizes.
        fits = (F.col("n") <= upto) & (F.col("n") >= above * threshold - EPS)
        head = F.slice("toks", 1, F.col("n") - F.col("least") + size)
        groups.append(F.when(fits, _groups(head, F.col("least"), size)).otherwise(none))
        above = upto
    keyed = ordered.select("k", "toks", "n", F.explode(F.array_distinct(F.concat(*groups))).alias("group"))
    a, b = (keyed.select("group", *[F.col(c).alias(f"{c}_{side}") for c in ("k", "toks", "n")]) for side in "ab")
    most = F.greatest("n_a", "n_b")
    pairs = a.join(b.hint("merge"), "group").filter((F.col("k_a") < F.col("k_b")) & (F.least("n_a", "n_b") >= most * threshold - EPS))
    # Of all groups that two sets share, only the first one reports them.
    size = F.coalesce(*[F.when(most <= upto, size) for upto, size in GROUP_SIZES.items()])

    def jaccard(both: Column) -> Column:
        score = F.size(both) / (F.col("n_a") + F.col("n_b") - F.size(both))
        return F.when((F.col("group") == F.xxhash64(F.slice(both, 1, size))) & (score >= threshold - EPS), score)

    # As an array's only element, the common tokens are not worked out again for each use.
    scores = F.array_compact(F.transform(F.array(F.array_intersect("toks_a", "toks_b")), jaccard))
    return pairs.select(F.col("k_a").alias("key_a"), F.col("k_b").alias("key_b"), F.explode(scores).alias("jaccard"))
