import numpy as np

from sitescope.llm.neighbours import nearest_neighbours


def test_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(12, 24))[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 24))).astype(np.float32)
    points[300:420] = points[7]  # one large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0]), (2005, [float("inf")] * 24), (5, points[5].tolist())]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, id int")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for q, got in by_query.items():
        exact = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        want = sorted((d, i) for i, d in enumerate(exact.tolist()) if i != q)[:10]
        assert len(got) == 10 and got == sorted(got)
        assert np.allclose([s for s, _ in got], [exact[i] for _, i in got], atol=1e-12)
        hits += len({i for _, i in got} & {i for _, i in want})
    assert hits / (10 * len(by_query)) >= 0.9


def test_few_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(none, none).collect() == []
    three = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(three, three.where("vec_id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 0.0), (1, 2, 2, 1.0)]
