import hashlib
import itertools
import random

import pytest

from sitescope.llm.suffix_dedup import COVERS, SECTION_BITS, remove_repeated_bytes


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, t in texts:
        for i in range(len(t) - width + 1):
            first[t[i : i + width]] = min(first.get(t[i : i + width], doc_id), doc_id)
    out = []
    for doc_id, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if first[t[i : i + width]] < doc_id:
                gone[i : i + width] = [True] * width
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(t), sum(gone), spans, kept, hashlib.sha256(kept).hexdigest()))
    return out


def test_covers_have_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [12, 50])
def test_equals_brute_force(spark, width):
    pick = random.Random(width)
    source = "".join(pick.choice("abcdé \n语") for _ in range(4000))
    rows = []
    for i in range(70):
        parts = []
        for _ in range(pick.randrange(1, 6)):
            at = pick.randrange(len(source))
            parts += [source[at : at + pick.randrange(3 * width)], "".join(pick.choice("abcdefgh") for _ in range(pick.randrange(40)))]
        rows.append((i, "".join(parts)))
    rows += [(70, None), (71, ""), (72, "z" * 5000), (73, "z" * 500), (74, source), (75, source), (76, source[:3000] + "!" + source[3000:]), (5, rows[5][1]), (-4, source[9:900])]
    documents = spark.createDataFrame([(i, t, "") for i, t in rows], "doc_id long, text string, kept string")
    found = remove_repeated_bytes(documents, width).collect()
    assert sorted((*r[:4], bytes(r[4]), r[5]) for r in found) == sorted(brute_force(rows, width))


def test_string_across_two_repeated_sections(spark):
    """Earlier documents hold either side of a string but not all of it, so a later quote repeats the third document."""
    pick = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    ends_section = next(q for q in map("".join, itertools.product(letters, repeat=4)) if (int.from_bytes(q.encode(), "little") * 0x9E3779B1) % 2**32 >> (32 - SECTION_BITS) == 0)
    filler = lambda n: "".join(pick.choice(letters) for _ in range(n))
    rows = []
    for i in range(0, 40, 4):
        text = filler(96) + ends_section + filler(26) + ends_section + filler(170)  # sections end at 100 and 130
        rows += [(i, text[:155]), (i + 1, text[120:]), (i + 2, text), (i + 3, text[110:160])]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert sorted((*r[:4], bytes(r[4]), r[5]) for r in found) == sorted(brute_force(rows, 50))


def test_empty_table_and_missing_ids(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    found = remove_repeated_bytes(spark.createDataFrame([(None, "x" * 60), (1, "x" * 60)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed) for r in found} == {(None, 0), (1, 60)}
