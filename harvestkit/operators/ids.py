"""Dense, gap-free ids in a global order without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest width of one id bucket, in units of the first order column.  Hits
# carry at most a page of positions per response, so a bucket of response
# numbers holds a bounded number of rows and the per-bucket window stays small.
MAX_BUCKET_WIDTH = 1 << 14

# Buckets wanted per core, so that small inputs still number rows in parallel.
BUCKETS_PER_CORE = 4


def bucket_width_for(df: DataFrame, key: str) -> int:
    """A bucket width giving about ``BUCKETS_PER_CORE`` buckets per core over
    the key's range, never wider than :data:`MAX_BUCKET_WIDTH`."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return MAX_BUCKET_WIDTH
    cores = df.sparkSession.sparkContext.defaultParallelism
    return int(max(1, min(MAX_BUCKET_WIDTH, (hi - lo + 1) // (BUCKETS_PER_CORE * cores))))


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    weights: dict[str, Column],
    bucket_width: int | None = None,
) -> DataFrame:
    """Add, per output name, 1 + the sum of its weight over all earlier rows.

    With weight 1 the output is a dense id from 1 in ``order_cols`` order.  With
    weight = size of a child list it is the first id of that row's children, so
    child ids can be assigned without a window over the child rows.

    Plan: rows are bucketed on the first order column; one aggregation gives
    each bucket's total (a table with one row per bucket, far smaller than the
    data); a running sum over that small table gives each bucket's offset; the
    offsets join back and a window partitioned by bucket finishes the sum.
    ``order_cols`` must identify a row, and the first of them should be
    roughly dense, like an arrival sequence: the offset table has one row per
    non-empty bucket, so very sparse keys would make it large.  Without
    ``bucket_width`` one small job reads the key range and picks it with
    :func:`bucket_width_for`.
    """
    if bucket_width is None:
        bucket_width = bucket_width_for(df, order_cols[0])
    t = df.withColumn("_bkt", F.floor(F.col(order_cols[0]) / F.lit(bucket_width)))
    names = list(weights)
    for i, name in enumerate(names):
        t = t.withColumn(f"_w{i}", weights[name].cast("long"))
    totals = t.groupBy("_bkt").agg(*[F.sum(f"_w{i}").alias(f"_t{i}") for i in range(len(names))])
    before = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bkt", *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(names))]
    )
    running = (
        Window.partitionBy("_bkt").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = t.join(offsets, "_bkt")
    for i, name in enumerate(names):
        out = out.withColumn(name, F.col(f"_o{i}") + F.sum(f"_w{i}").over(running) - F.col(f"_w{i}") + F.lit(1))
    drop = ["_bkt"] + [f"_w{i}" for i in range(len(names))] + [f"_o{i}" for i in range(len(names))]
    return out.drop(*drop)
