import random

import numpy as np

from sitescope.llm.quality import fit_quality, score_quality


def made_up(n, seed):
    """Made-up texts: good ones are plain sentences, poor ones shout or stutter."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice("the of and river stone walks under light a to".split()) for _ in range(pick.randrange(8, 60))]
        good = i % 4 > 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 8 else [w for w in words for _ in range(6)]
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(2000, 1)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (4, 7), (9999, 0)], "doc_id long, quality int")
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    weights = fit_quality(documents, labels)
    unseen = made_up(200, 2)
    odd = [(200, None, 0), (201, "", 0), (None, "the river", 1), (202, "light " * 50_000, 0)]
    scored = score_quality(spark.createDataFrame(unseen + odd, "doc_id long, text string, quality_score int"), weights).collect()
    assert len(scored) == 204 and all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.5) == bool(q) for r, (_, _, q) in zip(scored, unseen, strict=False)]
    assert sum(right) / len(right) > 0.95


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    weights = fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert not np.any(weights)
    assert [r.quality_score for r in score_quality(documents, weights).collect()] == [0.5]
