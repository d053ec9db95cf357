"""Find keys that several blocks of documents share, by exchanging compact sets of hashes.

A block holds whole documents and sends each of its distinct keys once, however often it has them,
so no key is hot. Keys are dealt to buckets by their leading bits; a block's part of a bucket is one
row of packed, sorted keys. The answer to a block is one bit per key that it sent. Since a block's
sorted keys follow from its documents alone, the block can compute them again to read the answer.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

KEYS_SCHEMA = "bucket int, block int, n int, keys binary, again binary"
HITS_SCHEMA = "block int, bucket int, hits binary"
HITS = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("hits", pa.binary())])


def part_counts(spark: SparkSession) -> tuple[int, int]:
    """Blocks and buckets to make: two blocks for each shuffle partition, so that sizes even out, and one bucket."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 2 * partitions, partitions


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, stored byte plane by byte plane: the leading planes are nearly all zero."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(np.ascontiguousarray(steps.T), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _cuts(keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    return np.searchsorted(keys, np.array([(i << bits) // buckets for i in range(1, buckets)], np.uint64)).tolist()


def key_rows(block: int, keys: np.ndarray, again: np.ndarray | None, buckets: int, bits: int = 64, first: int = 0) -> pa.Table:
    """A block's distinct sorted keys below 2**bits as rows of KEYS_SCHEMA.

    again: which keys the block has more than once. first: number of the first bucket; kinds of keys
    that must not meet take different ranges of buckets.
    """
    cuts = [0, *_cuts(keys, buckets, bits), len(keys)]
    rows = [
        (first + b, block, e - s, pack(keys[s:e]), None if again is None else np.packbits(again[s:e]).tobytes())
        for b, (s, e) in enumerate(zip(cuts, cuts[1:], strict=False))
        if e > s
    ]
    types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "block", "n", "keys", "again"])


def _shared(earlier_from: int | None):
    def answer(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        sizes = [r["n"] for r in rows]
        keys = np.concatenate([unpack(r["keys"], r["n"]) for r in rows])
        order = np.argsort(keys, kind="stable")  # equal keys stay in order of their blocks
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        hit = np.zeros(len(keys), bool)
        hit[order[1:]] = same
        if earlier_from is None or rows[0]["bucket"] < earlier_from:
            hit[order[:-1]] |= same
            hit |= np.concatenate([np.unpackbits(np.frombuffer(r["again"], np.uint8), count=r["n"]).astype(bool) for r in rows])
        ends = np.cumsum(sizes)
        found = [(r["block"], r["bucket"], np.packbits(hit[e - r["n"] : e]).tobytes()) for r, e in zip(rows, ends, strict=True) if hit[e - r["n"] : e].any()]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found, strict=True)) or [()] * 3, HITS.types, strict=True)], schema=HITS)

    return answer


def shared_keys(keys: DataFrame, earlier_from: int | None = None) -> DataFrame:
    """For each block and bucket, which keys occur more than once in all.

    From bucket earlier_from on, only keys that a block with a smaller number has too are reported.
    """
    return keys.groupBy("bucket").applyInArrow(_shared(earlier_from), HITS_SCHEMA)


def read_hits(hits: Iterable[dict], keys: np.ndarray, buckets: int, bits: int = 64, first: int = 0) -> np.ndarray:
    """A block's answers as a mask over its sorted distinct keys."""
    cuts = [0, *_cuts(keys, buckets, bits), len(keys)]
    out = np.zeros(len(keys), bool)
    for row in hits:
        b = row["bucket"] - first
        if not 0 <= b < buckets:
            continue
        s, e = cuts[b], cuts[b + 1]
        out[s:e] = np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=e - s)
    return out
