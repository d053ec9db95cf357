import math
import random

import numpy as np

from sitescope.llm import hard_negatives
from sitescope.llm.hard_negatives import CoverTree, mine_hard_negatives


def brute_force(rows, scale, k=5):
    usable = {i: (label, [math.floor(scale * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:k]:
            inside = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            out += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(inside[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    pick = random.Random(4)
    centres = [[pick.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [round(x + pick.gauss(0, 0.2), 1) for x in pick.choice(centres)], pick.randrange(3)) for i in range(500)]
    rows += [(600, None, 1), (610, [1.0, None, 0.0, 0.0], 1), (620, [1.0, math.nan, 0.0, 0.0], 1), (630, rows[0][1], None), (None, rows[0][1], 1), (640, [1.0], 1), (650, [0.0] * 4, 0)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, rows[10]]], "vec_id long, embedding array<float>, label int, rank string")
    found = mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"), scale=16)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 16)


def test_empty_table_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(frame, frame.limit(0)).collect() == []
    assert mine_hard_negatives(frame.limit(0), frame).collect() == []


def test_search_leaves_out_far_branches():
    pick = np.random.default_rng(2)
    vectors = np.concatenate([pick.normal(c, 2, (300, 8)) for c in pick.normal(0, 200, (20, 8))]).astype(np.int64)
    tree = CoverTree(**CoverTree.build(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors))
    assert sorted(tree.ids) == list(range(len(vectors)))
    opened = []

    class Points:
        def __getitem__(self, node):
            opened.append(own[node][1] - own[node][0])
            return own[node]

    own, tree.points = tree.points, Points()
    anchor = vectors[5].astype(float)
    scores = vectors @ vectors[5]
    best = sorted((-int(s), i) for i, s in enumerate(scores))
    everything = np.ones(len(vectors), bool)
    assert tree.best(anchor, 5, everything) == best[:5]
    high = -best[400][0]
    assert tree.best(anchor, 5, everything, high * 0.8, high) == [b for b in best if high * 0.8 <= -b[0] <= high][:5]
    assert sum(opened) < len(vectors) / 2
