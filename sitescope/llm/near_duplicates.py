"""Link documents whose word shingles are nearly the same, and name each group by its smallest id.

MinHash with tensored banding: two small collections of bands are computed, and every pair of a left
and a right band forms one table key. The tables number the product of the collections, so few hash
functions are needed. Documents with equal sets count once. In each table row one central document is
compared with the others, on full sets. Those that are then joined need no comparison with each other;
the few that stand apart are looked up among the rest, block by block, until no two documents of a row
are left both unjoined and uncompared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm import kernels as K
from sitescope.llm.text import shared_folder

#: Bands on each side and minhashes in a band: a pair of similarity 0.8 is missed once in 1,800 times.
BANDS, BAND_ROWS = 8, 2
#: Documents on each side when loose members of a large cluster are looked up.
BLOCK = 512
#: Words of 64 bits in the filter that finds the texts worth moving; it stays this small however many ids it holds.
FILTER_WORDS = 1 << 18

SIGNATURES = "doc_id long, n_shingles long, whole string, left array<long>, right array<long>"
SIGNATURE_TYPES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("whole", pa.string()), ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles, sorted, and where each document starts.

    Words are runs of anything but ASCII white space, with A to Z lower-cased; a text of fewer words
    than a shingle has is one shingle.
    """
    data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
    starts, ends, bounds = K.words(data, offsets)
    hashes = K.word_hashes(data, starts, ends)
    n = np.diff(bounds)
    short = np.flatnonzero((n > 0) & (n < width))
    at = np.concatenate([K.full_windows(bounds, width), bounds[short]])
    keys = K.range_hashes(hashes, at, np.concatenate([at[: len(at) - len(short)] + width, bounds[short + 1]]))
    doc = np.searchsorted(bounds, at, "right") - 1
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], np.searchsorted(doc[new], np.arange(len(offsets)))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = K.mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, last, data, offsets in K.chunks(*K.text_bytes(batch.column("text"))):
                keys, bounds = shingle_sets(data, offsets, width)
                some = np.diff(bounds) > 0
                least = np.zeros((last - first, len(odd)), np.uint64)
                for i, factor in enumerate(odd if len(keys) else []):
                    least[some, i] = np.minimum.reduceat(keys * factor, bounds[:-1][some])
                flat = least.reshape(-1)
                at = np.arange(0, flat.size, BAND_ROWS)
                bands = K.range_hashes(flat, at, at + BAND_ROWS).view(np.int64).reshape(-1, 2 * BANDS)
                # Two more sums over the set tell different sets apart beyond doubt.
                wholes = zip(*[np.add.reduceat(np.append(K.mix(keys + np.uint64(s)), np.uint64(0)), bounds[:-1]) for s in (1, 2)], np.diff(bounds), strict=True)
                columns = [
                    batch.column("doc_id")[first:last],
                    np.diff(bounds),
                    pa.array([f"{a:x}-{b:x}-{n}" if n else None for a, b, n in wholes], pa.string()),
                    pa.array([b[:BANDS] for b in bands], pa.list_(pa.int64())),
                    pa.array([b[BANDS:] for b in bands], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=SIGNATURE_TYPES)

    return sign


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in K.chunks(*K.text_bytes(batch.column("text"))):
                keys, bounds = shingle_sets(data, offsets, width)
                own = [keys[s:e].tobytes() for s, e in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:last], batch.column("hubs")[first:last], pa.array(own, pa.binary())], ["id", "hubs", "shingles"])

    return sets


def _similar(threshold_percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold_percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "linked"])

    return check


def _saved(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable id of every linked node: columns id, component. links: columns a and b.

    Each round points a node at the smallest label among its neighbours and then at that label's own, until
    nothing changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = _saved(both, folder, "links")
    labels = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    labels = _saved(labels, folder, "labels-0")
    for step in range(1, 1000):
        seen = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(seen, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        lower = lower.join(jump, "component", "left").select("id", "old", F.least("component", F.coalesce("next", "component")).alias("component"))
        lower = _saved(lower, folder, f"labels-{step}")
        labels = lower.select("id", "component")
        if lower.where("component < old").isEmpty():
            return labels
    raise RuntimeError("the links did not settle")


def _likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose id may be one of ``ids``: all that are, and some others whose hash sets the same bit.

    Texts are large and most have no near copy, so this keeps them out of the shuffle of an exact join.
    """
    key = F.xxhash64(F.col("id").cast("long"))
    word, bit = F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS)), F.pmod(key, F.lit(64)).cast("int")
    bits = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    met = rows.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(bits), "word")
    return met.where(F.expr("getbit(bits, bit) = 1")).select(*rows.columns)


def _compare(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Pairs (a, b) of a hub and a member of its cluster, and whether they are linked."""
    hubs = sets.where(F.array_contains("hubs", F.col("id"))).select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    members = sets.select(F.explode("hubs").alias("a"), F.col("id").alias("b"), F.col("shingles").alias("b_set")).where("a != b")
    sides = members.join(hubs, "a").select("a", "b", "a_set", "b_set")
    return sides.mapInArrow(_similar(threshold_percent), "a long, b long, linked boolean")


def _table_rows(bands: DataFrame) -> DataFrame:
    """Documents (id) by table key. Only bands that several documents have are combined: no other key can be shared."""
    single = bands.select("id", F.posexplode(F.concat("left", "right")).alias("at", "band"))
    shared = single.groupBy("at", "band").agg(F.count("*").alias("n")).where("n > 1")
    side = lambda first: F.collect_list(F.when((F.col("at") >= first) & (F.col("at") < first + BANDS), F.struct("at", "band")))
    several = single.join(shared, ["at", "band"], "left_semi").groupBy("id").agg(side(0).alias("left"), side(BANDS).alias("right"))
    return several.select("id", F.explode("left").alias("l"), "right").select("id", "l", F.explode("right").alias("r")).select("id", F.xxhash64("l", "r").alias("key"))


def _cross_links(threshold_percent: int):
    """Links between the loose members and all members of each cell; rows of a cell follow each other, loose ones first.

    A loose member gets one link to every component that it has a similar member of, so links are few.
    """

    def links(cell: pa.Table) -> Iterator[tuple[int, int]]:
        ids, component, loose = (cell.column(c).to_numpy() for c in ("id", "component", "loose"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        size = np.array([len(s) for s in sets])
        n = int(loose.sum())
        if not n or n == len(sets):
            return
        words, at = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.cumsum(size) - size
        members, starts = at[first[n] :], first[n:] - first[n]
        for i in range(n):
            own = np.zeros(len(words), np.int64)
            own[at[first[i] : first[i] + size[i]]] = 1
            both = np.add.reduceat(own[members], starts)
            near = 100 * both >= threshold_percent * (size[i] + size[n:] - both)
            found = np.flatnonzero(near & (component[n:] != component[i]))
            for j in found[np.unique(component[n:][found], return_index=True)[1]]:
                yield int(ids[i]), int(ids[n + j])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def finished() -> pa.RecordBatch:
            found = list(links(pa.Table.from_batches(waiting))) if waiting else []
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([f[side] for f in found], pa.int64()) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start < end:
                    if waiting and waiting[-1].column("cell")[0].as_py() != cells[start]:
                        yield finished()
                    waiting.append(batch.slice(start, end - start))
        yield finished()

    return check


def _loose_links(clusters: DataFrame, labels: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) between members of one cluster whose components differ. clusters: hub, id.

    Only members outside a cluster's largest component are looked up among the others. Both sides are cut
    to blocks, and each pair of blocks is one cell, so no cluster has to fit a task and no pairs are sent.
    """
    members = clusters.join(labels, "id", "left").select("hub", "id", F.coalesce("component", "id").alias("component"))
    groups = members.groupBy("hub", "component").agg(F.count("*").alias("n")).groupBy("hub")
    groups = groups.agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).where("n > most.n and n > 2")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    members = members.join(groups.select("hub", F.col("most.component").alias("largest"), blocks(F.col("n")).alias("down"), blocks(F.col("n") - F.col("most.n")).alias("across")), "hub")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = members.withColumn("loose", F.lit(0)).withColumn("i", own("down")).withColumn("j", every("across"))
    loose = members.where("component != largest").withColumn("loose", F.lit(1)).withColumn("j", own("across")).withColumn("i", every("down"))
    cells = placed.unionByName(loose).select(F.xxhash64("hub", "i", "j").alias("cell"), "loose", "id", "component").join(sets.select("id", "shingles"), "id")
    cells = cells.repartition("cell").sortWithinPartitions("cell", F.desc("loose"))
    return cells.select("cell", "loose", "id", "component", "shingles").mapInArrow(_cross_links(threshold_percent), "a long, b long")


def link_near_duplicates(documents: DataFrame, width: int = 5, threshold_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked if their sets of ``width``-word shingles share at least threshold_percent
    of their union. A text without words has an empty set and no links. A row without doc_id takes
    part in no link and is kept; rows that repeat an id share its links; other columns are ignored.
    """
    folder = shared_folder(documents.sparkSession, "near-duplicates")
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    rows = _saved(documents.mapInArrow(_signatures(width), SIGNATURES), folder, "rows")
    # One node for each distinct set: the smallest id that has it.
    nodes = rows.where("whole is not null and doc_id is not null").groupBy("whole").agg(F.min("doc_id").alias("id"))
    nodes = _saved(nodes, folder, "nodes")
    bands = rows.join(nodes, "whole").where("doc_id = id").select("id", "left", "right")
    table = _table_rows(bands)
    # Whoever shares most rows with others is close to what they have in common, so it is the hub of its rows.
    rows_of = table.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    table = _saved(table.join(rows_of, "key"), folder, "table")
    crowd = table.groupBy("id").agg(F.sum("n").alias("crowd"))
    hubs = table.join(crowd, "id").groupBy("key").agg(F.max_by("id", F.struct("crowd", -F.col("id"))).alias("hub"))
    # A document has at most one hub per table, and few documents have any.
    clusters = _saved(table.join(hubs, "key").groupBy("id").agg(F.collect_set("hub").alias("hubs")), folder, "clusters")
    texts = _likely_among(documents.withColumnRenamed("doc_id", "id"), clusters)
    sets = texts.join(clusters, "id").select("id", "hubs", "text")
    sets = _saved(sets.mapInArrow(_sets(width), "id long, hubs array<long>, shingles binary"), folder, "sets")
    compared = _compare(sets, threshold_percent)
    links = _saved(compared.where("linked").select("a", "b"), folder, "hub-links")
    labels = components(links, f"{folder}/hub-components")
    further = _saved(_loose_links(clusters.select(F.explode("hubs").alias("hub"), "id"), labels, sets, threshold_percent), folder, "loose-links")
    if not further.isEmpty():
        labels = components(links.union(further), f"{folder}/components")
    named = nodes.join(labels, "id", "left").select("whole", F.coalesce("component", "id").alias("component"))
    result = rows.join(named, "whole", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
