import hashlib
import math
import random

from pyspark.sql import functions as F

from sitescope.llm.centroids import cluster_vectors, with_inertia


def brute_force(rows, k, rounds, scale, dimensions):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    near = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(near(v), []).append(v)
        centroids = [[sum(x) // len(own[c]) for x in zip(*own[c], strict=True)] if c in own else old for c, old in enumerate(centroids)]
    found = [(i, near(v), far(v, centroids[near(v)])) for i, v in kept]
    total = sum(d for *_, d in found)
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), total, name(c)) for i, c, d in found)


def clusters(frame, k, rounds, dimensions):
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return with_inertia(*cluster_vectors(frame, k, rounds, start, scale=4, dimensions=dimensions))


def test_equals_brute_force(spark):
    pick = random.Random(8)
    # Few distinct values, so that many vectors are as near to one centroid as to another.
    rows = [(i, [pick.choice([-1.5, -0.3, 0.0, 0.25, 0.5, 2.0]) for _ in range(3)]) for i in range(400)]
    rows += [(500, None), (501, [1.0, None, 0.0]), (502, [1.0, math.nan, 0.0]), (503, [math.inf, 0.0, 0.0]), (504, [1.0]), (505, []), (7, rows[7][1]), (506, [1e5, -1e5, 3.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string").repartition(5)
    for k, rounds in ((16, 3), (1, 1), (5, 0)):
        assert sorted(map(tuple, clusters(frame, k, rounds, 3).collect())) == brute_force(rows, k, rounds, 4, 3)


def test_few_vectors_and_empty_table(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-5.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, clusters(frame, 16, 2, 2).collect())) == brute_force(rows, 16, 2, 4, 2)
    assert clusters(frame.limit(0), 16, 2, 2).collect() == []
