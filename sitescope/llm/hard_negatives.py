"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's best rows of its own label.

A score is the inner product of integer vectors. Candidates are dealt to blocks, and each block becomes
a cover tree. One more component lifts all its candidates to the same length, so a score follows from
the distance to the anchor, and a node's covering radius bounds the scores of all candidates below it.
The search opens the most promising node first, skips those outside the wanted scores and computes
exact scores at the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.text import shared_folder
from sitescope.llm.vectors import matrix, whole_vectors

#: Candidates in a tree and anchors searched together, on average.
TREE_ROWS, ANCHOR_ROWS = 8192, 4096
#: Covering radii shrink by this factor from level to level. Smaller groups than LEAF are leaves of the node above.
SHRINK, LEAF = 1.3, 16

TREE = "tree int, ids binary, labels binary, vectors binary, centres binary, radii binary, children binary, points binary"


class CoverTree:
    """Candidates in tree order. Node i covers its own points and those of its children, all within radii[i] of its centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: np.ndarray, radii: np.ndarray, children: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(float)
        self.centres, self.radii, self.children, self.points = self.vectors[centres], radii, children, points
        self.square = (self.vectors**2).sum(1).max(initial=0)

    @staticmethod
    def build(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """The tree's arrays."""
        norms = (vectors.astype(float) ** 2).sum(1)
        lifted = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        apart = lambda rows, centre: np.sqrt(((lifted[rows] - lifted[centre]) ** 2).sum(1))
        waiting, centres, radii, children, points, order = [(0, np.arange(len(ids)))], [], [], [], [], []
        placed = 0
        for centre, rows in waiting:  # grows while it is read, level by level
            near = apart(rows, centre)
            radius = near.max()
            group, groups = np.zeros(len(rows), int), [centre]
            # The farthest row becomes the next centre until all are covered, so centres keep their distance from each other.
            while near.max() > radius / SHRINK and len(groups) * LEAF <= len(rows):
                groups.append(rows[near.argmax()])
                distance = apart(rows, groups[-1])
                group[distance < near] = len(groups) - 1
                near = np.minimum(near, distance)
            sizes = np.bincount(group, minlength=len(groups))
            below = np.flatnonzero(sizes >= LEAF) if len(groups) > 1 and near.max() <= radius / SHRINK else []
            own = rows[~np.isin(group, below)]
            centres.append(centre)
            radii.append(radius)
            children.append((len(waiting), len(waiting) + len(below)))
            points.append((placed, placed + len(own)))
            order.append(own)
            placed += len(own)
            waiting += [(groups[g], rows[group == g]) for g in below]
        at = np.concatenate(order)
        place = np.empty(len(at), int)
        place[at] = np.arange(len(at))
        return {
            "ids": ids[at], "labels": labels[at], "vectors": vectors[at].astype(np.int32), "centres": place[centres],
            "radii": np.array(radii), "children": np.array(children), "points": np.array(points),
        }

    def best(self, anchor: np.ndarray, k: int, allowed: np.ndarray, low: float = -math.inf, high: float = math.inf) -> list[tuple[int, int]]:
        """The k highest scores from low to high among allowed candidates, as (-score, id); ties by smaller id."""
        both = float(anchor @ anchor) + self.square
        slack = 1 + 1e-9 * both  # for rounding
        found: list[tuple[int, int]] = []
        heap = [(-math.inf, 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            least = max(low, -found[-1][0]) if len(found) == k else low
            if -bound < least:
                break
            first, last = self.points[node]
            scores = self.vectors[first:last] @ anchor
            good = np.flatnonzero(allowed[first:last] & (scores >= least) & (scores <= high))
            if len(good):
                good = good[np.lexsort((self.ids[first + good], -scores[good]))[:k]]
                found = sorted(found + [(-int(scores[i]), int(self.ids[first + i])) for i in good])[:k]
            first, last = self.children[node]
            if first < last:
                distance = np.sqrt(np.maximum(both - 2 * (self.centres[first:last] @ anchor), 0))
                most = (both - np.maximum(distance - self.radii[first:last], 0) ** 2) / 2 + slack
                fewest = (both - (distance + self.radii[first:last]) ** 2) / 2 - slack
                for i in np.flatnonzero((most >= least) & (fewest <= high)):
                    heapq.heappush(heap, (-most[i], first + int(i)))
        return found


def _plant(key: tuple, rows: pa.Table) -> pa.Table:
    tree = CoverTree.build(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))
    return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), **{name: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for name, a in tree.items()}})


def _read(row: pa.Table) -> CoverTree:
    array = lambda name, kind: np.frombuffer(row[name][0].as_py(), kind)
    ids = array("ids", np.int64)
    pairs = [array(name, np.int64).reshape(-1, 2) for name in ("children", "points")]
    return CoverTree(ids, array("labels", np.int64), array("vectors", np.int32).reshape(len(ids), -1), array("centres", np.int64), array("radii", np.float64), *pairs)


def _search(trees: DataFrame, anchors: DataFrame, n_trees: int, n_blocks: int, look: Callable[[CoverTree, dict, np.ndarray], Iterable[tuple]], schema: str) -> DataFrame:
    """What ``look`` finds for each anchor in each tree. Anchors meet trees block by block."""
    names = [column.split()[0] for column in schema.split(", ")]

    def both(tree: pa.Table, some: pa.Table) -> pa.Table:
        planted, vectors = _read(tree), matrix(some["vector"]).astype(float)
        rows = [row for anchor, vector in zip(some.drop(["vector"]).to_pylist(), vectors, strict=True) for row in look(planted, anchor, vector)]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*rows, strict=True) if rows else [()] * len(names), strict=True)})

    every = lambda n: F.explode(F.slice(F.sequence(F.lit(0), F.lit(n)), 1, n))
    trees, anchors = trees.withColumn("block", every(n_blocks)), anchors.withColumn("tree", every(n_trees))
    return trees.groupBy("tree", "block").cogroup(anchors.groupBy("tree", "block")).applyInArrow(both, schema)


def _first(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a window of scores.

    vectors: vec_id, embedding and label; anchors: vec_id of rows of vectors. Components count as
    floor(scale * component). A negative's score lies between low_percent and high_percent of the positive's.
    Higher scores come first, ties by smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Rows without vec_id, label or vector, with a null or non-finite component,
    or of another length than most take no part. Of rows that repeat an id one counts, that with the smallest label, then vector.
    """
    spark, folder = vectors.sparkSession, shared_folder(vectors.sparkSession, "negatives")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    rows = whole_vectors(rows.where("vec_id is not null and label is not null"), scale)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    n_trees = math.ceil(rows.count() / TREE_ROWS)
    asked = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    n_blocks = math.ceil(asked.count() / ANCHOR_ROWS)
    dealt = lambda frame, name, n: frame.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int"))
    dealt(rows, "tree", n_trees).groupBy("tree").applyInArrow(_plant, TREE).write.parquet(f"{folder}/trees")
    trees, asked = spark.read.parquet(f"{folder}/trees"), dealt(asked, "block", n_blocks)

    def same_label(tree: CoverTree, anchor: dict, vector: np.ndarray) -> Iterable[tuple]:
        allowed = (tree.labels == anchor["label"]) & (tree.ids != anchor["vec_id"])
        return [(anchor["vec_id"], i, -score) for score, i in tree.best(vector, positives, allowed)]

    def other_labels(tree: CoverTree, anchor: dict, vector: np.ndarray) -> Iterable[tuple]:
        allowed = tree.labels != anchor["label"]
        for top in anchor["scores"]:
            window = -(-low_percent * top // 100), high_percent * top // 100
            yield from ((anchor["vec_id"], top, i, -score) for score, i in tree.best(vector, negatives, allowed, *window))

    found = _search(trees, asked, n_trees, n_blocks, same_label, "anchor_id long, positive_id long, positive_score long")
    _first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives")
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    found = _search(trees, asked.join(scores, "vec_id"), n_trees, n_blocks, other_labels, "anchor_id long, positive_score long, negative_id long, negative_score long")
    found = _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
