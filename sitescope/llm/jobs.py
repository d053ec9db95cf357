"""Corpus jobs: each reads whole tables of a data folder and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.centroids import cluster_vectors, with_inertia
from sitescope.llm.decontamination import items_met, mark_contamination
from sitescope.llm.hard_negatives import mine_hard_negatives
from sitescope.llm.html_text import extract_text
from sitescope.llm.licenses import PHRASES, find_licenses
from sitescope.llm.near_duplicates import link_near_duplicates
from sitescope.llm.neighbours import nearest_neighbours
from sitescope.llm.packing import pack_documents
from sitescope.llm.quality import fit_quality, score_quality
from sitescope.llm.repeated_windows import remove_repeated_windows
from sitescope.llm.secrets import BASE, scan_secrets, spans_text
from sitescope.llm.suffix_dedup import remove_repeated_bytes
from sitescope.llm.text import shared_folder
from sitescope.llm.token_counts import count_tokens

#: A document passes as good from this score on: losing good text costs more than keeping some poor text.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 35 words that stands more than once in the corpus."""
    return remove_repeated_windows(_table(spark, data_dir, "documents"), width=35, with_text=False).drop("kept")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 50 bytes that a document with a smaller id also has."""
    return remove_repeated_bytes(_table(spark, data_dir, "documents"), width=50, with_text=False).drop("kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), length=1024, with_ids=False).drop("ids")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model learnt from the labels outside the held-out fifth."""
    documents = _table(spark, data_dir, "documents")
    weights = fit_quality(documents, _table(spark, data_dir, "labels").where(~held_out()))
    scored = score_quality(documents.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every document word that lies in ten consecutive words of a benchmark item."""
    benchmark = _table(spark, data_dir, "benchmark")
    marked = mark_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"), benchmark, width=10)
    return items_met(marked, benchmark, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document, with a ledger of its own in the checkpoint directory."""
    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), shared_folder(spark, "secrets"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    found = found.withColumn("base", F.filter("secrets", lambda s: s.kind.isin(*BASE)))
    return found.select("doc_id", *[count(kind) for kind in BASE], F.sha2(spans_text("base").cast("binary"), 256).alias("base_sha256"), spans_text("secrets").alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the license phrases and notices that it prints."""
    found = find_licenses(_table(spark, data_dir, "documents"))
    places = [F.col(f"phrases.`{p}`") for p in PHRASES]
    base = F.array_compact(F.array(*[F.when(at["n"] > 0, F.lit(label)) for at, label in zip(places, PHRASES.values(), strict=True)]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    n_base = sum((at["n"] for at in places), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        n_base.cast("long").alias("n_base"),
        F.least(*[at["first"] for at in places]).cast("long").alias("first_word"),
        F.greatest(*[at["last"] for at in places]).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("notices.label"))).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 percent of their four-word shingles."""
    return link_near_duplicates(_table(spark, data_dir, "documents"), width=4, threshold_percent=80)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


#: Longest document that a training sample of one context window takes whole.
TOKEN_LIMIT = 512


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those that are too long for one sample."""
    counted = count_tokens(_table(spark, data_dir, "documents"), "byte_bpe_50k.json")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with every seventh label moved on as noise that mining has to bear."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", noisy)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids in three rounds, from a start drawn by hashed ids."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return with_inertia(*cluster_vectors(_table(spark, data_dir, "embeddings"), k=16, rounds=3, start=drawn))
