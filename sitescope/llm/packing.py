"""Pack tokenised documents into sequences of a fixed length with little padding.

Documents arrive one by one and are placed for good, except for the last few: a document's full
sequences stand alone, and its rest goes to the fill level that leaves the smallest sum of squared
counts of partly filled sequences, which keeps every level in stock for the sizes to come. What is
still open at the end of a partition is joined and cut anew, so each partition pads one sequence.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
#: The vocabulary as the tokenizer's file and as a file of ranks.
VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
PIECE_TYPES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.list_(pa.int32()))])


class Encoder:
    """Token ids of byte_bpe_50k.json in the given folder.

    Its rank file gives the same ids several times faster; only texts that spell out a special token
    need the full tokenizer, which gives such a string its own id.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        path = os.path.join(folder, VOCABULARY)
        with open(path, encoding="utf-8") as f:
            self.special = [t["content"] for t in json.load(f)["added_tokens"]]
        with open(os.path.join(folder, RANKS), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.full = Tokenizer.from_file(path)
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Packer:
    """Places pieces (document, start, ids, document's tokens) and returns each sequence once it is full."""

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1)  # partly filled sequences by fill level
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple) -> list | None:
        size = len(piece[2])
        if size == self.length:
            return [piece]
        # Growth of the sum of squares when a sequence moves from level h to h + size.
        after = 2 * self.levels[size:] + 1
        after[-1] = 0
        before = -2 * self.levels[: len(after)] + 1
        before[0] = 0
        allowed = self.levels[: len(after)] > 0
        allowed[0] = True
        level = int(np.argmin(np.where(allowed, after + before, np.inf)))
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.open.setdefault(level + size, []).append(sequence)
        self.levels[level + size] += 1
        return None

    def rest(self) -> Iterator[list]:
        """The open sequences, fullest first, joined and cut at the sequence length."""
        sequence, room = [], self.length
        for level in sorted(self.open, reverse=True):
            for doc, start, ids, total in (p for s in self.open[level] for p in s):
                while len(ids):
                    sequence.append((doc, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        yield sequence
                        sequence, room = [], self.length
        if sequence:
            yield sequence


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece: where it stands in its document and in its sequence, and its token ids.

    Every document ends with id 0, so a null or empty text is that one id. sequence_id is unique over
    all partitions; ``ids`` is null unless with_ids. Rows with the same or no doc_id are packed each
    for itself; other columns are ignored. tokenizer_dir holds byte_bpe_50k.json and its rank file on
    every executor (default: the executor's TOKENIZER_DIR).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = Encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"]), Packer(length)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def add(sequence: list) -> None:
            nonlocal number
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset, ids if with_ids else None))
                offset += len(ids)
            number += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(PIECE_TYPES)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES.types, strict=True)], schema=PIECE_TYPES)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for start in range(0, len(ids), length):
                    if full := packer.place((doc, start, ids[start : start + length], len(ids))):
                        add(full)
                if len(rows) >= 4096:
                    yield flush()
        for sequence in packer.rest():
            add(sequence)
            if len(rows) >= 4096:
                yield flush()
        yield flush()

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
