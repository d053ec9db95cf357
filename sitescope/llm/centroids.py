"""Cluster integer vectors around centroids, with exact distances throughout.

Which of two centroids is nearer depends on the side of their bisecting plane that a vector lies on:
one dot product with an integer normal against a threshold. Centroids 0, 1, ... meet in a knock-out
tournament, so each vector needs one such test less than there are centroids, and one distance in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.llm.text import shared_folder
from sitescope.llm.vectors import matrix, whole_vectors


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of all pairs: for i < j, j is nearer to x exactly if x . normal[i, j] > threshold[i, j]."""
    squares = (centroids**2).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance to it."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(vectors), np.int64)
    for challenger in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", vectors, normals[winner, challenger])
        winner[side > thresholds[winner, challenger]] = challenger
    return winner, ((vectors - centroids[winner]) ** 2).sum(1)


def _sums(centroids: np.ndarray):
    """Per part of the input: how many vectors each centroid won, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0))
            winner, _ = nearest(vectors, centroids)
            counts += np.bincount(winner, minlength=k)
            np.add.at(sums, winner, vectors)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return add


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of the vectors it won; those without any stay."""
    parts = vectors.select("vector").mapInArrow(_sums(centroids), "cluster long, n long, sums array<long>").where("n > 0")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
    # The driver gets one whole number per centroid and dimension, whatever the number of vectors.
    means = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in means.collect():
        moved[row["cluster"], row["at"]] = int(row["sum"]) // row["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, start: Column, scale: int = 64, dimensions: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance (vec_id, cluster, distance), and the final centroids.

    vectors: vec_id and embedding. The k vectors smallest in ``start`` (ties: the smaller vector) are the
    first centroids, or all if there are fewer. Each round assigns every vector to its nearest centroid
    and moves the centroids to the floored means. Vectors that are null, of another length, or hold null
    or non-finite components take no part. Repeated rows and rows without vec_id count each for itself.
    """
    spark, folder = vectors.sparkSession, shared_folder(vectors.sparkSession, "centroids")
    kept = whole_vectors(vectors.select("vec_id", F.col("embedding").alias("vector"), start.alias("start")).where(F.size("vector") == dimensions), scale)
    kept.write.parquet(f"{folder}/vectors")
    kept = spark.read.parquet(f"{folder}/vectors")
    first = kept.orderBy(F.col("start").asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = nearest(matrix(batch.column("vector")), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = kept.selectExpr("cast(vec_id as long) vec_id", "vector").mapInArrow(assign, "vec_id long, cluster int, distance long")
    assigned.write.parquet(f"{folder}/assigned")
    return spark.read.parquet(f"{folder}/assigned"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distance of each row's cluster and of all rows, and a hash of its centroid's components."""
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()  # one row per centroid
    rows = [(r["cluster"], r["sum"], sum(other["sum"] for other in sums), hashes[r["cluster"]]) for r in sums]
    named = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
