import hashlib
import random
import re

from sitescope.llm.repeated_windows import remove_repeated_windows


def brute_force(rows, width):
    """Every window of every document against every other, word by word."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = {}
    for ws in words:
        for i in range(len(ws) - width + 1):
            seen[tuple(ws[i : i + width])] = seen.get(tuple(ws[i : i + width]), 0) + 1
    out = []
    for (doc_id, _), ws in zip(rows, words, strict=True):
        gone = {j for i in range(len(ws) - width + 1) if seen[tuple(ws[i : i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(w for j, w in enumerate(ws) if j not in gone)
        out.append((doc_id, len(ws), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_equals_brute_force(spark):
    pick = random.Random(3)
    vocabulary = ["a", "b", "é", "wörd", "语言", "x y", "\x1c", "end."]
    rows = [(i, "".join(pick.choice(vocabulary) + pick.choice([" ", "\n", "\t ", "\r\n"]) for _ in range(pick.randrange(30)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n "), (63, "a"), (64, "r " * 3000), (5, rows[5][1]), (65, "one two three four five"), (66, " one two\tthree four five ")]
    documents = spark.createDataFrame([(i, t, i % 3) for i, t in rows], "doc_id long, text string, n_words int")
    found = remove_repeated_windows(documents, width=5).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(rows, 5), key=str)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
