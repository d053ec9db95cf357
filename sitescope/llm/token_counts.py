"""Count the tokens of texts exactly, in bounded memory however long a text is.

A long text is encoded in chunks that overlap. Two chunks are joined at a place in the overlap where
both have a token boundary that the whole text must have as well: a space or line feed after another
character, which no token of the vocabulary contains. Where an overlap holds no such place, it grows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.packing import RANKS, VOCABULARY, Encoder

#: Characters in a chunk of a long text, and in the first overlap of two chunks. Short texts are encoded together up to a chunk's size.
CHUNK, OVERLAP = 50_000, 500

#: How vocabularies write a space and a line feed.
MARKS = {" ": " Ġ▁", "\n": "\nĊ"}


class Counter:
    """Counts tokens with the library that a tokenizer file belongs to: tokenizers for .json, sentencepiece for .model.

    The count of a text is that of its ids without special tokens added; special strings in a text are
    read as the library does by default.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.chunk, self.overlap = chunk, overlap
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.sizes: Callable[[list[str]], list[int]] = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]

            def spans(text: str) -> np.ndarray:
                # This library counts bytes: turn them into characters.
                chars = np.concatenate([[0], np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)])
                return chars[np.array([(p.begin, p.end) for p in model.encode(text, return_type="proto").pieces], np.int64)]

            self.spans = spans
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            pieces = model.get_vocab(with_added_tokens=True)
            self.sizes = lambda texts: [len(e) for e in model.encode_batch(texts, add_special_tokens=False)]
            folder, name = os.path.split(path)
            if name == VOCABULARY and os.path.exists(os.path.join(folder, RANKS)):
                # The rank file gives the same ids several times faster, save for characters newer than its split pattern.
                encode, whole = Encoder(folder), self.sizes
                self.sizes = lambda texts: [len(encode(t)) if t.isascii() or max(t) < "\U00030000" else whole([t])[0] for t in texts]
            self.spans = lambda text: model.encode(text, add_special_tokens=False).offsets
        every = "".join(MARKS.values())
        self.breaks = "".join(c for c, marks in MARKS.items() if not any(re.search(f"[^{every}][{marks}]", p) for p in pieces))

    def _encode(self, text: str, first: int, last: int) -> tuple[int, np.ndarray, np.ndarray]:
        starts, ends = np.array(self.spans(text[first:last]), np.int64).reshape(-1, 2).T + first
        return first, starts, ends

    def _common(self, text: str, left: tuple, right: tuple, first: int, last: int) -> int | None:
        """The first place in the overlap where neither chunk has a token across a stable boundary."""
        for found in re.finditer(f"(?<=\\S)[{self.breaks}]", text[first:last]) if self.breaks else ():
            at = first + found.start()
            before = [np.searchsorted(starts, at) for _, starts, _ in (left, right)]
            if all(n == 0 or ends[n - 1] <= at for n, (_, _, ends) in zip(before, (left, right), strict=True)):
                return at
        return None

    def long(self, text: str) -> int:
        """Tokens of one text, encoded in overlapping chunks."""
        total, done, end = 0, 0, min(self.chunk, len(text))
        left = self._encode(text, 0, end)
        while end < len(text):
            back = self.overlap
            while True:
                # One character before the last joint keeps that joint inside the chunk.
                first = max(end - back, done - 1, 0)
                last = min(end + self.chunk + 2 * (back - self.overlap), len(text))
                right = self._encode(text, first, last)
                joint = done if first < max(done, 1) else self._common(text, left, right, first, end)
                if joint is not None:
                    break
                back *= 2
            total += int(np.searchsorted(left[1], joint) - np.searchsorted(left[1], done))
            left, done, end = right, joint, last
        return total + int(len(left[1]) - np.searchsorted(left[1], done))

    def __call__(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        group, size = [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = self.long(text)
                continue
            group.append(i)
            size += len(text)
            if size > self.chunk or i == len(texts) - 1:
                for j, n in zip(group, self.sizes([texts[j] for j in group]), strict=True):
                    counts[j] = n
                group, size = [], 0
        for j, n in zip(group, self.sizes([texts[j] for j in group]) if group else [], strict=True):
            counts[j] = n
        return counts


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens.

    tokenizer: path of a .json or .model file on every executor; a relative one starts in the executor's
    TOKENIZER_DIR. A null text counts as empty, repeated rows and missing ids are counted row by row, and
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = Counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), chunk, overlap)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                counts = counter([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
