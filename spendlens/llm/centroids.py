"""Exact k-means over whole-number vectors, with most distance computations ruled out beforehand.

The distance between two vectors is at least that of their means and of their deviations from the
mean: with sums S and deviations V of d components, ``|x - c|^2 >= (Sx - Sc)^2 / d + (Vx - Vc)^2``.
Centroids are kept sorted by their mean.  The search for a vector's centroid starts at the vector's own mean
and moves outwards; it ends as soon as the means alone are further apart than the nearest centroid
found, and passes over centroids whose deviation rules them out.  What remains is compared in whole
numbers, so results depend neither on partitioning nor on rounding.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .storage import stored
from .vectors import is_finite, matrix, whole_numbers

# Components up to this size keep squared distances of 64 of them within 64 bits.
MOST = 1 << 27


def _profile(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the components and length of the deviation from their mean, for each row."""
    x = x.astype(np.float64)
    sums = x.sum(axis=1)
    return sums, np.sqrt(np.maximum(0, np.square(x).sum(axis=1) - np.square(sums) / x.shape[1]))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row of ``x``, the smaller number on ties, and its squared distance.

    Also returns how many distances were computed.
    """
    n, k, d = len(x), len(centroids), x.shape[1]
    (sums, spread), (c_sums, c_spread) = _profile(x), _profile(centroids)
    order = np.argsort(c_sums, kind="stable")
    ranked = c_sums[order]
    above = np.searchsorted(ranked, sums)
    below, edge = above - 1, np.concatenate([[-np.inf], ranked, [np.inf]])
    best, found, left, computed = np.full(n, np.iinfo(np.int64).max), np.full(n, k), np.arange(n), 0
    while len(left):
        down, up = sums[left] - edge[below[left] + 1], edge[above[left] + 1] - sums[left]
        upward = up < down
        apart = np.square(np.minimum(down, up)) / d
        limit = best[left] * (1 + 1e-9) + 1e-3  # room for the rounding of the two bounds
        open_ = apart <= limit
        left, upward, apart, limit = left[open_], upward[open_], apart[open_], limit[open_]
        c = order[np.where(upward, above[left], below[left])]
        above[left[upward]] += 1
        below[left[~upward]] -= 1
        near = apart + np.square(spread[left] - c_spread[c]) <= limit
        rows, c = left[near], c[near]
        computed += len(rows)
        far = np.square(x[rows] - centroids[c]).sum(axis=1)
        closer = (far < best[rows]) | (far == best[rows]) & (c < found[rows])
        best[rows[closer]], found[rows[closer]] = far[closer], c[closer]
    return found, best, computed


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id`` of each vector with its ``cluster`` and squared ``distance``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, far, _ = nearest(matrix(b.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(found, pa.int32()), pa.array(far)], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the rounded-down means of their vectors; empty ones stay.

    Each task sends one sum per centroid and component, whatever the number of its vectors.
    """
    k, d = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, d + 1), np.int64)  # the last column counts the vectors
        for b in batches:
            x = matrix(b.column("vector"), d)
            found = nearest(x, centroids)[0]
            for c in np.unique(found):
                sums[c, :d] += x[found == c].sum(axis=0)
                sums[c, d] += (found == c).sum()
        some = np.flatnonzero(np.repeat(sums[:, d] > 0, d + 1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums.ravel()[some])], names=["place", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long")
    out, found = centroids.copy(), defaultdict(dict)
    for r in totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        found[r["place"] // (d + 1)][r["place"] % (d + 1)] = int(r["total"])
    for c, sums in found.items():
        out[c] = [sums[i] // sums[d] for i in range(d)]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3", scale: int = 1024, width: int = 64) -> DataFrame:
    """k-means over ``vectors`` (id, vector): id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components are multiplied by ``scale`` and rounded down.  Left out are vectors that have not exactly
    ``width`` components, that hold a null, NaN or infinite one, or one of over 2**27 after scaling.  The
    first centroids are the ``k`` vectors whose ids, behind ``seed``, have the smallest SHA-256; fewer
    vectors give fewer clusters, none an empty result.  Rows with equal ids are clustered each on its
    own.  ``distance`` is squared, ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all
    vectors; ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.
    The driver holds the centroids only.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where((F.size("vector") == width) & is_finite(F.col("vector"))).select("id", whole_numbers(F.col("vector"), scale).alias("vector"))
    kept = stored(usable.where(F.forall("vector", lambda x: F.abs(x) <= MOST)), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.select("vector", drawn.alias("draw")).orderBy("draw", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(kept, centroids)
        if np.array_equal(before, centroids):
            break
    assigned = stored(_assign(kept, centroids), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, n in inertia.items()]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the stored embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return cluster_vectors(vectors).withColumnRenamed("id", "vec_id")
