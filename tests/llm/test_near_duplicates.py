import random
import re

from corpus_pipeline import keep_one_of_each
from sitescope.llm.near_duplicates import link_near_duplicates


def brute_force(rows, width):
    sets = []
    for doc_id, text in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(ws[i : i + width]) for i in range(max(1, len(ws) - width + 1))} if ws else set())
    label = {d: d for d, _ in rows}
    changed = True
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            a, b = rows[i][0], rows[j][0]
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((d, len(s), label[d], label[d] == d) for (d, _), s in zip(rows, sets, strict=True))


def test_equals_brute_force(spark):
    pick = random.Random(12)
    word = lambda: pick.choice("abcdefghijklmnop") + pick.choice("éxyz") + str(pick.randrange(9))
    rows = []
    for group in range(14):
        base = [word() for _ in range(pick.randrange(60, 160))]
        for _ in range(12):
            own = list(base)
            for _ in range(pick.randrange(6)):  # around the threshold, so that some chains link and some do not
                own[pick.randrange(len(own))] = word()
            rows.append((len(rows) * 7 % 1009, pick.choice([" ", "\n"]).join(own)))
    rows += [(2001, None), (2002, " "), (2003, "One two"), (2004, "one TWO"), (2005, "one two three"), (2006, "w " * 3000), (2007, rows[0][1]), (1, rows[5][1])]
    rows = list(dict(rows).items())
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    found = sorted(map(tuple, link_near_duplicates(documents, width=4).collect()))
    assert found == brute_force(rows, 4)


def test_empty_table_and_missing_ids(spark):
    assert link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    found = link_near_duplicates(spark.createDataFrame([(None, "a b"), (2, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(None, 1, None, True), (2, 1, 2, True), (3, 1, 2, False)}


def test_pipeline_keeps_one_row_of_each_group(spark):
    """Repeated rows, an id used for two texts, and copies without an id."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(9, text("a")), (4, text("a") + " end"), (5, text("b")), (5, text("b")), (9, text("c")), (None, text("d")), (None, text("d")), (None, text("b")), (None, None), (7, "")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[i] for i in (1, 2, 4, 5, 8, 9)], key=str)


def test_few_texts_without_a_near_copy_are_moved(spark):
    from sitescope.llm.near_duplicates import _likely_among

    texts = spark.range(-5000, 45_000).selectExpr("id", "'text' text")
    kept = {r.id for r in _likely_among(texts, spark.range(-50, 50)).collect()}
    assert set(range(-50, 50)) <= kept and len(kept) < 200


def test_large_group_just_under_the_threshold(spark, monkeypatch):
    """Near copies of which most pairs are about 75 percent similar: some link, some don't, and none may be missed."""
    from sitescope.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    pick = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(500):
        own = list(base)
        for _ in range(pick.randrange(1, 8)):
            own[pick.randrange(len(own))] = f"x{pick.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    found = sorted(map(tuple, link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()))
    assert found == brute_force(rows, 4)
    assert 1 < len({component for _, _, component, _ in found}) < 400
