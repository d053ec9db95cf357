"""Find the words of documents that a benchmark's items also contain.

The items' n-grams of normalised words form a small hash set that goes to every task. A document is
first probed with short grams at wide steps, of which every full window holds one; only documents
with a match are searched window by window, and each find is verified word by word. A large benchmark
goes out in parts of bounded size, one after the other, and the finds of all parts are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sitescope.llm.text import shared_folder, spaced_words, word_array

HITS = "array<struct<start:int,length:int,gram:string>>"
#: Columns that marking adds, in place of any of these names.
ADDED = ("n_words", "n_hit", "hits")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows of each item: item_id, length, gram. An item of fewer words is one window."""
    items = benchmark.where("item_id is not null").select("item_id", spaced_words(F.col("text")).alias("spaced"))
    items = items.select("item_id", word_array(F.col("spaced")).alias("words")).where("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(width)))
    grams = F.expr("transform(sequence(1, size(words) - length + 1), i -> array_join(slice(words, i, length), ' '))")
    return items.select("item_id", "length", F.explode(grams).alias("gram")).distinct()


def _starts(length: int, step: int = 1) -> str:
    return f"if(size(_words) < {length}, array(), sequence(0, size(_words) - {length}, {step}))"


def _hash(at: str, length: int) -> str:
    return f"xxhash64({', '.join(f'{at}[{i}]' if at == 'words' else f'_words[i + {i}]' for i in range(length))})"


def mark_contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, max_windows: int = 200_000) -> DataFrame:
    """All columns and rows of documents plus n_words, n_hit and hits, which replace columns of these names.

    hits lists every place where a benchmark window stands (first word from 0, length, words), and
    n_hit counts the words inside any of them. Words are runs of ASCII letters and digits and of all
    characters beyond ASCII, with A to Z lower-cased. Null and empty texts have no words; items without
    words or id match nothing. The windows go to every task, about max_windows of them at a time; with
    more, the documents are first stored in the session's checkpoint directory and read once for each part.
    """
    # Held as one value each, so that no column of the caller's meets a name used below.
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ADDED]
    documents = documents.select(F.struct(*columns).alias("document"), "text")
    windows = benchmark_windows(benchmark, width).select("length", "gram").distinct()
    known = windows.limit(max_windows + 1).collect()
    if len(known) <= max_windows:
        return _counted(_with_hits(documents, known))
    return _counted(_with_hits_by_parts(documents, windows, max_windows))


def _with_hits_by_parts(documents: DataFrame, windows: DataFrame, max_windows: int) -> DataFrame:
    """As _with_hits, for any number of windows."""
    spark, folder = documents.sparkSession, shared_folder(documents.sparkSession, "contamination")
    windows.write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    # Stored with a key of its own for each row, which every part then sees alike.
    documents.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    n_parts = -(-windows.count() // max_windows)
    for part in range(n_parts):
        known = windows.where(F.pmod(F.xxhash64("gram"), F.lit(n_parts)) == part).collect()
        # Filtered when read again: a filter here would search each text twice.
        _with_hits(stored.select("_row", "text"), known).select("_row", "hits").write.parquet(f"{folder}/hits/part={part}")
    by_length = F.expr("array_sort(flatten(collect_list(hits)), (a, b) -> if(a.length = b.length, a.start - b.start, a.length - b.length))")
    hits = spark.read.schema(f"_row long, hits {HITS}").parquet(f"{folder}/hits").where("size(hits) > 0").groupBy("_row").agg(by_length.alias("hits"))
    rows = stored.join(hits, "_row", "left").withColumn("hits", F.coalesce("hits", F.expr(f"cast(array() as {HITS})")))
    return rows.drop("_row").withColumn("_words", word_array(spaced_words(F.col("text"))))


def _counted(rows: DataFrame) -> DataFrame:
    inside = "size(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.length - 1)))))"
    return rows.select("document.*", "hits", F.expr("cast(size(_words) as long)").alias("n_words"), F.expr(f"cast({inside} as long)").alias("n_hit"))


def _with_hits(documents: DataFrame, known: list[Row]) -> DataFrame:
    """The documents with their words and every place of the known windows (length, gram)."""
    spark = documents.sparkSession
    by_length: dict[int, list[list[str]]] = {}
    for length, gram in known:
        by_length.setdefault(length, []).append(gram.split(" "))

    def hash_set(grams: set[tuple[str, ...]], length: int) -> str:
        rows = spark.createDataFrame([(list(g),) for g in grams], "words array<string>")
        return ", ".join(f"{r[0]}L" if r[0] > -(2**63) else "-9223372036854775807L - 1" for r in rows.selectExpr(_hash("words", length)).distinct().collect())

    probes, finds = ["false"], [f"cast(array() as {HITS})"]
    for length, grams in sorted(by_length.items()):
        # Every window of n words holds a run of (n + 1) // 2 words that starts at a multiple of the step.
        short = (length + 1) // 2
        parts = hash_set({tuple(g[i : i + short]) for g in grams for i in range(length - short + 1)}, short)
        probes.append(f"exists({_starts(short, length - short + 1)}, i -> {_hash('_words', short)} in ({parts}))")
        whole = hash_set({tuple(g) for g in grams}, length)
        places = f"filter({_starts(length)}, i -> {_hash('_words', length)} in ({whole}))"
        found = f"transform({places}, i -> struct(i as start, {length} as length, array_join(slice(_words, i + 1, {length}), ' ') as gram))"
        texts = ", ".join(f"'{' '.join(g)}'" for g in grams)
        finds.append(f"filter({found}, h -> h.gram in ({texts}))")
    rows = documents.withColumn("_words", word_array(spaced_words(F.col("text"))))
    rows = rows.withColumn("_probed", F.expr(" or ".join(probes)))
    # The row number makes no difference to the result, but keeps Spark from moving a later filter on the
    # marks below them, where every text would be searched again and again.
    return rows.withColumn("hits", F.expr(f"if(_probed and monotonically_increasing_id() >= 0, concat({', '.join(finds)}), cast(array() as {HITS}))"))


def items_met(marked: DataFrame, benchmark: DataFrame, width: int = 10, max_windows: int = 200_000) -> DataFrame:
    """For each row of marked (doc_id, n_words, n_hit, hits) the sorted distinct ids, as text, of the items it met."""
    rows = marked.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "n_hit", F.array_distinct("hits.gram").alias("grams"))
    met = rows.select("row", "doc_id", "n_words", "n_hit", F.explode_outer("grams").alias("gram"))
    windows = benchmark_windows(benchmark, width).select("gram", F.col("item_id").cast("string").alias("item_id"))
    small = windows.limit(max_windows + 1).count() <= max_windows  # beyond, the join shuffles
    found = met.join(F.broadcast(windows) if small else windows, "gram", "left").groupBy("row", "doc_id", "n_words", "n_hit")
    return found.agg(F.sort_array(F.collect_set("item_id")).alias("items")).drop("row")
