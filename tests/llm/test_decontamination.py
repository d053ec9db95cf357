import random
import re

import pytest

from sitescope.llm.decontamination import items_met, mark_contamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, benchmark, width):
    out = []
    for doc_id, text in documents:
        words, hit, items = words_of(text), set(), set()
        for item, item_text in benchmark:
            own = words_of(item_text)
            n = min(width, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == own[i : i + n]:
                        hit |= set(range(j, j + n))
                        items.add(str(item))
        out.append((doc_id, len(words), len(hit), sorted(items)))
    return sorted(out, key=str)


@pytest.mark.parametrize("max_windows", [200_000, 40])
def test_equals_brute_force(spark, max_windows):
    pick = random.Random(4)
    text = lambda n: "".join(pick.choice(["A", "b", "É", "é", "x9", "语"]) + pick.choice([" ", ", ", "\n"]) for _ in range(n))
    benchmark = [(i, text(pick.randrange(3, 14))) for i in range(25)] + [(90, None), (91, " .,"), (92, "b"), (93, "it's x9"), (10, "again A b")]
    documents = [(i, text(pick.randrange(60))) for i in range(50)] + [(50, None), (51, ""), (52, "b " * 3000), (53, "IT S X9"), (3, "a b again a B")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, hits int")
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    found = items_met(mark_contamination(docs, items, 5, max_windows), items, 5, max_windows).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == brute_force(documents, benchmark, 5)


def test_parts_give_the_same_hits(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (1, "x"), (None, "c d e b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d"), (2, "c d e f"), (3, "b"), (4, "e f g")], "item_id int, text string")
    whole, parts = (sorted(map(str, mark_contamination(docs, items, 3, n).collect())) for n in (100, 2))
    assert whole == parts


def test_empty_benchmark(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in mark_contamination(docs, items).select("n_words", "n_hit").collect()] == [(2, 0)]
