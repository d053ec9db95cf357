"""Remove every byte string of a fixed width that an earlier document also has, by sorting suffixes.

Two suffixes matter only if they tie over the whole width, and few do, so sorting all of them would
be wasted. Positions whose distance from their document's start lies in a difference cover are
sorted first: for any two suffixes that tie, some short shift takes both to such a position, so a
suffix without a tied sample position within reach cannot tie and is left out. The others are dealt
to buckets, and each bucket is sorted by itself. Suffixes are ordered by a 64-bit hash of their first
``width`` bytes rather than by alphabet, since only ties count; a key then has the same size
however long the tie is.

Documents lie in blocks by range of id, so the order of blocks is the order of documents. Long
sections that an earlier document repeats whole are found first and need no suffixes of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm import kernels as K
from sitescope.llm.keysets import KEYS_SCHEMA, key_rows, part_counts, read_hits, shared_keys

#: Difference covers: every remainder is the difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
#: Sections end where the content says so, on average after 2 to this power bytes.
SECTION_BITS = 8

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
RESULT_TYPES = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]
)


class Block:
    """The documents of one block in order of id, and the keys that follow from them."""

    def __init__(self, table: pa.Table, width: int, bits: int):
        self.table = table.sort_by("doc_id")
        self.width, self.bits = width, bits
        self.period = max(p for p in COVERS if p <= max(3, 2 * width // 3))
        self.data, self.offsets = K.text_bytes(self.table["text"])
        self.order = np.unique(self.table["doc_id"].to_numpy(), return_inverse=True)[1]

    def pieces(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for first, _, data, offsets in K.chunks(self.data, self.offsets):
            yield int(self.offsets[first]), data, offsets

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions and short keys of the bytes that every suffix within reach shares with them."""
        cover = np.zeros(self.period, bool)
        cover[list(COVERS[self.period])] = True
        reach = self.width - self.period + 1
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for base, data, offsets in self.pieces():
            n = np.diff(offsets)
            at = np.arange(len(data))
            at = at[cover[(at - np.repeat(offsets[:-1], n)) % self.period] & (at + reach <= np.repeat(offsets[1:], n))]
            places.append(at + base)
            keys.append(K.byte_window_hashes(data, at, reach) >> np.uint64(64 - self.bits))
        return np.concatenate(places), np.concatenate(keys)

    def sections(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and key of every section, each with all bytes of the suffix keys that start in it."""
        starts, ends, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for base, data, offsets in self.pieces():
            four = sum(data[i : len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4)) if len(data) > 3 else np.zeros(0, np.uint32)
            ends_here = np.flatnonzero((four * np.uint32(0x9E3779B1)) >> np.uint32(32 - SECTION_BITS) == 0) + 4
            cuts = np.union1d(offsets, ends_here)
            doc_end = offsets[np.searchsorted(offsets, cuts[:-1], "right")]
            s, e = cuts[:-1], np.minimum(cuts[1:] + self.width - 1, doc_end)
            long = e - s >= self.width
            s, e = s[long], e[long]
            starts.append(s + base)
            ends.append(e + base)
            keys.append(K.range_hashes(K.byte_values(data), s, e))
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(keys)

    def suffixes(self, tied: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and key of each suffix that may tie; tied: sample positions, known: places whose key an earlier document sends."""
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        near = np.zeros(len(self.data) + self.period + 1, np.int32)
        near[tied + 1] = 1
        near = np.cumsum(near, dtype=np.int32)
        for base, data, offsets in self.pieces():
            at = K.full_windows(offsets, self.width)
            g = at + base
            at = at[(near[g + self.period] > near[g]) & ~known[g]]
            places.append(at + base)
            keys.append(K.byte_window_hashes(data, at, self.width))
        return np.concatenate(places), np.concatenate(keys)

    def repeats_earlier(self, places: np.ndarray, keys: np.ndarray, in_earlier_block: np.ndarray) -> np.ndarray:
        """Which places have a key that a document with a smaller id has, in this block or an earlier one."""
        if not len(places):
            return np.zeros(0, bool)
        doc = self.order[np.searchsorted(self.offsets, places, "right") - 1]
        by_key = np.argsort(keys)
        ordered = keys[by_key]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        group = np.diff(np.append(first, len(keys)))
        out = np.zeros(len(keys), bool)
        out[by_key] = (doc[by_key] > np.repeat(np.minimum.reduceat(doc[by_key], first), group)) | np.repeat(in_earlier_block, group)
        return out


def _sections_and_ties(block: Block, hits: list[dict], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tied sample positions, places whose full width lies in one repeated section, and all bytes of such sections."""
    places, keys = block.samples()
    known, _ = K.distinct(keys)
    tied = places[np.isin(keys, known[read_hits(hits, known, parts, block.bits)])]
    starts, ends, keys = block.sections()
    whole = block.repeats_earlier(starts, keys, read_hits(hits, K.distinct(keys)[0], parts, first=parts))
    starts, ends = starts[whole], ends[whole]
    # Bytes that only several sections cover together need not stand in any one earlier document.
    return tied, K.covered(len(block.data), starts, ends - block.width + 1), K.covered(len(block.data), starts, ends)


def _result(block: Block, removed: np.ndarray, with_text: bool) -> pa.Table:
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = removed[edges]
    count = lambda mask: np.concatenate([[0], np.cumsum(mask)])[block.offsets]
    cuts, kept = count(~removed).tolist(), block.data[~removed].tobytes()
    texts = [kept[s:e] for s, e in zip(cuts, cuts[1:], strict=False)]
    digests = [hashlib.sha256(t).hexdigest() for t in texts]
    columns = [block.table["doc_id"], np.diff(block.offsets), np.diff(count(removed)), np.diff(count(begins)), pa.array(texts if with_text else [None] * len(texts), pa.binary()), digests]
    return pa.table(columns, schema=RESULT_TYPES)


def remove_repeated_bytes(documents: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """One row per document: its bytes, those removed, their maximal runs, and what is left.

    A byte goes if it lies in a string of ``width`` bytes that also starts in a document with a
    smaller doc_id. ``kept`` holds the remaining UTF-8 bytes, which may cut a character (null unless
    with_text). A null text counts as empty and a null id as smaller than any other; rows with the same
    id do not remove each other's text; other columns are ignored.
    """
    spark = documents.sparkSession
    n_blocks, parts = part_counts(spark)
    parts = -(-parts // 2)  # for each of three kinds of keys
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(64, max(24, math.ceil(math.log2(size + 1)) + 5))  # few samples tie by chance, at any size
    limits = np.unique(rows.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.to_numpy().astype(float), "right").astype("int32"))

    blocks = rows.withColumn("block", block_of("doc_id"))

    def send_samples(table: pa.Table) -> pa.Table:
        block, number = Block(table, width, bits), table["block"][0].as_py()
        sections, _ = K.distinct(block.sections()[2])
        return pa.concat_tables([key_rows(number, *K.distinct(block.samples()[1]), parts, bits), key_rows(number, sections, None, parts, first=parts)])

    def send_suffixes(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(table):
            return key_rows(0, np.zeros(0, np.uint64), None, parts)
        block = Block(table, width, bits)
        tied, known, _ = _sections_and_ties(block, hits.to_pylist(), parts)
        _, keys = block.suffixes(tied, known)
        return key_rows(table["block"][0].as_py(), K.distinct(keys)[0], None, parts, first=2 * parts)

    def remove(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(table):
            return RESULT_TYPES.empty_table()
        block, rows = Block(table, width, bits), hits.to_pylist()
        tied, known, removed = _sections_and_ties(block, rows, parts)
        places, keys = block.suffixes(tied, known)
        places = places[block.repeats_earlier(places, keys, read_hits(rows, K.distinct(keys)[0], parts, first=2 * parts))]
        return _result(block, removed | K.covered(len(removed), places, places + width), with_text)

    ties = shared_keys(blocks.groupBy("block").applyInArrow(send_samples, KEYS_SCHEMA), earlier_from=parts)
    suffixes = blocks.groupBy("block").cogroup(ties.groupBy("block")).applyInArrow(send_suffixes, KEYS_SCHEMA)
    hits = ties.unionByName(shared_keys(suffixes, earlier_from=0))
    result = blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(remove, RESULT)
    return result.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
