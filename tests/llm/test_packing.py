import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sitescope.llm.packing import pack_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_round_trip(spark):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    texts = ["".join(pick.choice(["word ", "Ünï ", "12 ", "\n", "语言", "!!"]) for _ in range(pick.randrange(120))) for _ in range(300)]
    texts += [None, "", "long " * 4000, "a <|endoftext|> b"]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(documents, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = [x for p in own for x in p.ids]
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    assert sum(sum(p.length for p in own) < 64 for own in by_sequence.values()) <= 3


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
