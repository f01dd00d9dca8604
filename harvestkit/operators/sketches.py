"""Frequent items from a bounded-memory sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items that the sketch can follow at once; its error is about rows / tracked.
TRACKED_ITEMS = 65_536


def frequent_items(df: DataFrame, col: str, min_share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Items whose share of rows is at least ``min_share``, with estimated counts.

    One aggregation merges the sketches of all tasks.  Items are reported from
    nine tenths of ``min_share`` on, so that an estimate slightly too low drops
    none at or above it.  Returns (item, est_rows).
    """
    least = 0.9 * min_share
    found = df.agg(F.expr(f"approx_top_k(`{col}`, {int(1 / least) + 1}, {tracked})").alias("top"), F.count(col).alias("n"))
    return found.select("n", F.inline("top")).filter(F.col("count") >= least * F.col("n")).select(
        "item", F.col("count").cast("double").alias("est_rows")
    )
