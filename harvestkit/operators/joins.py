"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its row count.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked, and the join falls back to a shuffle join that adaptive query
    execution may still turn into a broadcast once sizes are known.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy first stage at least one task per core.

    A small table stored as one Parquet row group is read by a single task;
    such input is round-robin repartitioned to the default parallelism.  Large
    inputs, already split into many partitions, and streams are returned
    unchanged, so no shuffle is added where it would cost more than it gains.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
