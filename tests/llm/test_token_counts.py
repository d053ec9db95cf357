import os
import random

import pytest

from sitescope.llm.token_counts import Counter, count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")

PARTS = ["word ", "  ", "Ünï ", "12 ", "\n", "\n\n ", "语言。", "!!", "it's ", "\t", "é", "<|endoftext|>", "a" * 40, " ", "　x", "\r\n", "\U0003134a", "🧪"]


def whole(name, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return len(SentencePieceProcessor(model_file=path).encode(text))
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunks_count_as_the_whole_text(name):
    pick = random.Random(3)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(900))) for _ in range(30)]
    texts += ["a" * 5000, "语" * 3000, " " * 4000, "\n" * 1000 + "b", "one two " * 700, "x" * 900 + " y" * 300 + "z" * 900]
    for chunk, overlap in ((50, 5), (300, 20)):
        counter = Counter(os.path.join(os.environ["TOKENIZER_DIR"], name), chunk, overlap)
        assert counter(texts) == [whole(name, t) for t in texts]


def test_overlap_grows_until_a_boundary_is_found():
    counter = Counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 60, 2)
    seen = []
    encode = counter._encode
    counter._encode = lambda text, first, last: seen.append((first, last)) or encode(text, first, last)
    text = "some words " + "unbroken" * 40 + " and more words" * 10
    assert counter.long(text) == whole("byte_bpe_50k.json", text)
    starts = [first for first, _ in seen]
    assert any(later < earlier for earlier, later in zip(starts, starts[1:], strict=False))


def test_documents(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, "语", None), (3, None, "y"), (4, "", "z"), (5, "long words " * 5000, "")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), "byte_bpe_50k.json", chunk=1000).collect()
    wanted = [(i, len((t or "").encode()), whole("byte_bpe_50k.json", t or "")) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), "byte_bpe_50k.json").collect() == []
