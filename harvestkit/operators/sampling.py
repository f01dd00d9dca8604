"""Seeded per-group sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, key: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per group, drawn uniformly without replacement.

    Each row gets a pseudo-random priority from a hash of (seed, key); the k
    smallest priorities of a group win.  The same seed gives the same sample,
    and ``row_number() <= k`` lets Spark keep only k rows per group in each
    task before the shuffle, so a huge group costs k rows of shuffle per task.
    """
    prio = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(group).orderBy("_prio", key)
    return (
        df.withColumn("_prio", prio)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .drop("_prio", "_rn")
    )
