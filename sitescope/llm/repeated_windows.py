"""Remove every passage of a fixed number of words that occurs more than once in the corpus.

Each window of consecutive words gets a Rabin-Karp hash. Spark counts the hashes over all documents
(`keysets`); overlapping repeated windows merge into maximal removed intervals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm import kernels as K
from sitescope.llm.keysets import KEYS_SCHEMA, key_rows, part_counts, read_hits, shared_keys

RESULT = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
RESULT_TYPES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string())])


def _windows(data, offsets, width):
    starts, ends, bounds = K.words(data, offsets)
    at = K.full_windows(bounds, width)
    return starts, ends, bounds, at, K.range_hashes(K.word_hashes(data, starts, ends), at, at + width)


def _distinct(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    found = [_windows(data, offsets, width)[-1] for *_, data, offsets in K.chunks(*K.text_bytes(texts))]
    return K.distinct(np.concatenate([np.zeros(0, np.uint64), *found]))


def _remove(table: pa.Table, hits: pa.Table, width: int, buckets: int, with_text: bool) -> pa.Table:
    if not len(table):
        return RESULT_TYPES.empty_table()
    keys, _ = _distinct(table["text"], width)
    repeated = keys[read_hits(hits.to_pylist(), keys, buckets)]
    n_words, n_removed, kept_texts, digests = [], [], [], []
    for *_, data, offsets in K.chunks(*K.text_bytes(table["text"])):
        starts, ends, bounds, at, hashes = _windows(data, offsets, width)
        at = at[np.isin(hashes, repeated)]
        removed = K.covered(len(starts), at, at + width)
        gone = np.concatenate([[0], np.cumsum(removed)])[bounds]
        n_words += np.diff(bounds).tolist()
        n_removed += np.diff(gone).tolist()
        # Kept words with one space after each, save for a document's last kept word.
        kept = np.flatnonzero(~removed)
        doc = np.searchsorted(bounds, kept, "right")
        joined = kept[:-1][doc[1:] == doc[:-1]]
        stay, out = K.covered(len(data), starts[kept], ends[kept]), data.copy()
        out[ends[joined]], stay[ends[joined]] = 0x20, True
        cuts = np.concatenate([[0], np.cumsum(stay)])[offsets].tolist()
        out = out[stay].tobytes()
        for s, e in zip(cuts, cuts[1:], strict=False):
            digests.append(hashlib.sha256(out[s:e]).hexdigest())
            kept_texts.append(out[s:e].decode("utf-8") if with_text else None)
    return pa.table([table["doc_id"].cast(pa.int64()), n_words, n_removed, pa.array(kept_texts, pa.string()), digests], schema=RESULT_TYPES)


def remove_repeated_windows(documents: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """One row per document: its words, how many lie in a repeated window, and what is left.

    Words are runs of anything but ASCII white space. A window counts as repeated if its words also
    stand elsewhere, in the same document or another. ``kept`` holds the remaining words joined by
    single spaces (null unless with_text). A null, empty or blank text has no words; a text shorter
    than the window stays whole; repeated rows are documents of their own; other columns are ignored.
    """
    n_blocks, buckets = part_counts(documents.sparkSession)
    blocks = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def send(table: pa.Table) -> pa.Table:
        return key_rows(table["block"][0].as_py(), *_distinct(table["text"], width), buckets)

    def remove(table: pa.Table, hits: pa.Table) -> pa.Table:
        return _remove(table, hits, width, buckets, with_text)

    hits = shared_keys(blocks.groupBy("block").applyInArrow(send, KEYS_SCHEMA))
    return blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(remove, RESULT)
