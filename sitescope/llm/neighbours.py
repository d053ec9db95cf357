"""Approximate nearest neighbours by Euclidean distance, over a neighbour graph.

The graph is built by descent: starting from rough neighbours, every vector's neighbours are compared
with each other, since a neighbour of a neighbour is likely a neighbour, until little improves. A
search walks the graph greedily from the query's own node. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.text import shared_folder

#: Neighbours kept per node, size of the first exact groups, and rounds of descent at most.
DEGREE, GROUP, ROUNDS = 20, 160, 8
#: The descent ends when the sum of all distances falls by less than this share.
SETTLED = 0.004

EDGE = "id long, near long, distance float"


def _save(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def _matrix(vectors: pa.Array, dtype: type = np.float32) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


def _edges(ids: np.ndarray, near: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near), pa.array(np.sqrt(np.maximum(squares, 0)).astype(np.float32))], ["id", "near", "distance"])


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of each group; x: groups, rows, dimensions."""
    norm = (x**2).sum(-1)
    out = norm[..., :, None] + norm[..., None, :] - 2 * x @ x.swapaxes(-1, -2)
    out[..., np.arange(x.shape[-2]), np.arange(x.shape[-2])] = np.inf
    return out


def _closest(edges: DataFrame, n: int = DEGREE) -> DataFrame:
    order = Window.partitionBy("id").orderBy("distance", "near")
    return edges.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")


def _first_edges(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Exact neighbours within groups of vectors that lie next to each other along a few random directions."""
    directions = np.random.default_rng(7).normal(size=(4, dimensions)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _matrix(batch.column("vector")) @ directions.T
            for i in range(len(directions)):
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(np.full(len(batch), i, np.int32)), pa.array(along[:, i])], ["id", "vector", "direction", "along"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                group = batch.slice(first, GROUP)
                if len(group) > 1:
                    ids, squares = group.column("id").to_numpy(), _squares(_matrix(group.column("vector")))
                    k = min(DEGREE, len(ids) - 1)
                    best = np.argpartition(squares, k - 1, axis=1)[:, :k]
                    yield _edges(np.repeat(ids, k), ids[best].ravel(), np.take_along_axis(squares, best, 1).ravel())

    rows = nodes.mapInArrow(project, "id long, vector array<float>, direction int, along float")
    rows = rows.repartitionByRange("direction", "along").sortWithinPartitions("direction", "along")
    return rows.select("id", "vector").mapInArrow(compare, EDGE)


def _local_joins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each list with each other; keep what improves a member's own neighbours."""
    for batch in batches:
        lists = batch.column("members")
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten()
        ids, worst, vectors = flat.field("id").to_numpy(), flat.field("worst").to_numpy(), _matrix(flat.field("vector"))
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 1]):
            for some in np.array_split(starts[sizes == size], 1 + (sizes == size).sum() // 500):
                at = some[:, None] + np.arange(size)
                squares = _squares(vectors[at])
                k = min(6, size - 1)
                best = np.argpartition(squares, k - 1, axis=2)[:, :, :k]
                found = np.take_along_axis(squares, best, 2)
                better = found < (worst[at] ** 2)[:, :, None]
                group, row, _ = np.nonzero(better)
                yield _edges(ids[at[group, row]], ids[at[group, best[better]]], found[better])


def build_graph(nodes: DataFrame, folder: str, dimensions: int) -> DataFrame:
    """The DEGREE nearest nodes found for each node: id, near, distance. nodes: id, vector."""
    graph = _save(_closest(_first_edges(nodes, dimensions).distinct()), folder, "graph-0")
    total = graph.agg(F.sum("distance")).first()[0] or 0
    for step in range(1, ROUNDS + 1):
        # Of a popular node's admirers the closest take part; the others still see it in their own lists.
        back = _closest(graph.select(F.col("near").alias("id"), F.col("id").alias("near"), "distance"))
        members = graph.union(back).select("id", "near").distinct()
        worst = graph.groupBy("id").agg(F.max("distance").alias("worst"))
        known = nodes.join(worst, "id").select(F.col("id").alias("near"), F.struct("id", "worst", "vector").alias("member"))
        lists = members.join(known, "near").groupBy("id").agg(F.collect_list("member").alias("members"))
        found = lists.select("members").mapInArrow(_local_joins, EDGE)
        # The same pair met in two lists may differ in the last digit.
        merged = graph.union(found).groupBy("id", "near").agg(F.min("distance").alias("distance"))
        graph = _save(_closest(merged), folder, f"graph-{step}")
        before, total = total, graph.agg(F.sum("distance")).first()[0] or 0
        if total >= before * (1 - SETTLED):
            break
    return graph


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = _matrix(batch.column("a"), np.float64) - _matrix(batch.column("b"), np.float64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("near"), pa.array(np.sqrt((apart**2).sum(1)))], ["id", "near", "distance"])


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, folder: str, pool_size: int = 160) -> DataFrame:
    """The pool_size nearest nodes met from each query node (column id): id, near, distance in double precision."""
    own = nodes.join(queries.select("id").distinct(), "id", "left_semi").select("id", F.col("vector").alias("a"))
    # Links lead both ways: a node that few others point to is found from its own neighbours.
    back = _closest(graph.select(F.col("near").alias("id"), F.col("id").alias("near"), "distance"), 2 * DEGREE)
    links = _save(graph.union(back).select(F.col("id").alias("via"), F.col("near").alias("next")).distinct(), folder, "links")
    pool, fresh = None, queries.select("id", F.col("id").alias("near")).distinct()
    for step in range(1, 50):
        # Whatever is new in the pool is opened; what was ever dropped from it is farther than all that is in it.
        met = fresh.select("id", F.col("near").alias("via")).join(links, "via").select("id", F.col("next").alias("near")).where("id != near").distinct()
        if pool is not None:
            met = met.join(pool, ["id", "near"], "left_anti")
        pairs = met.join(nodes.select(F.col("id").alias("near"), F.col("vector").alias("b")), "near").join(own, "id").select("id", "near", "a", "b")
        found = pairs.mapInArrow(_distances, "id long, near long, distance double").withColumn("step", F.lit(step))
        pool = _save(_closest(found if pool is None else pool.union(found), pool_size), folder, f"pool-{step}")
        fresh = pool.where(F.col("step") == step)
        if fresh.isEmpty():
            break
    return pool.drop("step")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows found for each query: query_id, rank, vec_id, score (distance).

    vectors: vec_id and embedding; queries: vec_id of rows of vectors. A row is never its own
    neighbour; ties go to the smaller vec_id. Rows that repeat an id with the same vector count once. Vectors that
    are null, zero, not finite throughout or of another length than most take no part, as queries neither.
    """
    folder = shared_folder(vectors.sparkSession, "neighbours")
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"), usable.alias("usable"))
    vectors = vectors.where("usable and vec_id is not null").select("vec_id", "vector")
    size = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = size.n if size else 1
    vectors = vectors.where(F.size("vector") == dimensions)
    nodes = _save(vectors.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector").dropDuplicates(["id"]), folder, "nodes")
    ids = _save(vectors.join(nodes, "vector").select("vec_id", "id").distinct(), folder, "ids")
    asked = ids.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    graph = build_graph(nodes, folder, dimensions)
    found = _closest(search_graph(graph, nodes, asked, folder), k).unionByName(asked.select("id", F.col("id").alias("near"), F.lit(0.0).alias("distance")).distinct())
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy("id").orderBy("vec_id")
    copies = ids.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1).select(F.col("id").alias("near"), "vec_id")
    results = asked.withColumnRenamed("vec_id", "query_id").join(found, "id").join(copies, "near").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    results = results.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", F.col("distance").alias("score"))
    return results.where(F.col("rank") <= k)
