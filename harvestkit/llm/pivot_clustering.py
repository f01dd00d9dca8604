"""Clusters integer vectors by k-means, skipping most distances with a pivot table.

The distance of every vector to a few fixed pivots is stored once.  By the
triangle inequality, a centroid is at least as far from a vector as their
distances to any pivot differ, so each round computes distances only to the
centroids that this bound cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.session import ensure_checkpoint_dir, new_work_dir

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Squared distances of 64 components below this limit fit into 64 bits.
LARGEST = 1 << 27
# Rounding may lift a bound above the true distance by a few units in the last place.
SLACK = 1e-9


def as_integers(vector: Column, scale: int = SCALE) -> Column:
    """The floor of every component times ``scale``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, size: int = SIZE) -> Column:
    """True for vectors of the right size whose components are all numbers and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every point."""
    return np.stack([((vectors - p) ** 2).sum(1) for p in points], 1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray):
    """Number and squared distance of each vector's nearest centroid, the smaller number if tied.

    ``to_pivots`` holds the vectors' squared distances to the pivots.
    """
    own, theirs = np.sqrt(to_pivots), np.sqrt(squared_distances(centroids, pivots))
    bound = np.zeros((len(vectors), len(centroids)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(own[:, k, None] - theirs[None, :, k]), out=bound)
    cluster = bound.argmin(1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    possible = bound * (1 - SLACK) <= np.sqrt(distance)[:, None] * (1 + SLACK) + SLACK
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, c])
        found = ((vectors[rows] - centroid) ** 2).sum(1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, found[better]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def _with_pivots(pivots: np.ndarray) -> Callable:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = _matrix(b["v"], pivots.shape[1])
            if len(vectors) and np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"components of {LARGEST} or more have distances beyond 64 bits")
            flat = pa.array(squared_distances(vectors, pivots).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(pivots), np.int32), flat)
            yield pa.RecordBatch.from_arrays([b["id"], b["v"], lists], ["id", "v", "p"])

    return measured


def _sums(pivots: np.ndarray, centroids: np.ndarray) -> Callable:
    """Per task, one row for each cluster and component: the sum and the number of vectors."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for b in batches:
            vectors = _matrix(b["v"], pivots.shape[1])
            cluster, _ = nearest(vectors, _matrix(b["p"], len(pivots)), pivots, centroids)
            np.add.at(totals, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
        k, size = centroids.shape
        columns = [np.repeat(np.arange(k), size), np.tile(np.arange(size), k), totals.ravel(), np.repeat(counts, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "n"])

    return summed


def _assigned(pivots: np.ndarray, centroids: np.ndarray) -> Callable:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = nearest(_matrix(b["v"], pivots.shape[1]), _matrix(b["p"], len(pivots)), pivots, centroids)
            columns = [b["id"], pa.array(found[0].astype(np.int32)), pa.array(found[1])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return assigned


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector: str = "embedding",
    size: int = SIZE,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) per usable vector, and the final centroids.

    The first centroids, which also serve as pivots, are the vectors whose ids
    have the smallest hashes.  A round moves every centroid that has vectors to
    their mean, rounded down; distances are squared.  Null vectors, other sizes
    and components that are null or not finite are left out.  Rows that repeat
    count each time, null ids are never first centroids unless ids run out, and
    a table without usable vectors gives no rows and no centroids.  Only the
    centroids and one sum per cluster and component reach the driver.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.filter(usable(F.col(vector), size))
    rows = rows.select(F.col(id_col).alias("id"), as_integers(F.col(vector)).alias("v"))
    rank = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "v").limit(clusters).collect()
    pivots = np.array([r["v"] for r in first], np.int64).reshape(-1, size)
    if not len(pivots):
        return spark.createDataFrame([], f"id {kind}, cluster int, distance bigint"), pivots
    folder = f"{new_work_dir(spark, 'pivots')}/table"
    rows.mapInArrow(_with_pivots(pivots), f"id {kind}, v array<bigint>, p array<bigint>").write.parquet(folder)
    table = spark.read.parquet(folder)
    centroids = pivots.copy()
    for _ in range(rounds):
        sums = table.select("v", "p").mapInArrow(
            _sums(pivots, centroids), "cluster bigint, component bigint, total bigint, n bigint"
        )
        sums = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        for r in sums.filter("n > 0").collect():
            centroids[r["cluster"], r["component"]] = r["total"] // r["n"]
    return table.mapInArrow(_assigned(pivots, centroids), f"id {kind}, cluster int, distance bigint"), centroids
