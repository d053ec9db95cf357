"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes all documents that the one before kept. ``run`` stores every stage's result as
Parquet, so a run that stopped can go on without repeating the stages it had finished.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.decontamination import mark_contamination
from sitescope.llm.jobs import MIN_QUALITY, held_out
from sitescope.llm.near_duplicates import link_near_duplicates
from sitescope.llm.packing import pack_documents
from sitescope.llm.quality import fit_quality, score_quality
from sitescope.llm.secrets import redact, scan_secrets
from sitescope.llm.text import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).drop("quality_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep one row: that with the smallest id, or any if none has an id."""
    # Ids may repeat or be missing, so rows are linked and kept by a stored key of their own.
    folder = shared_folder(spark, "keyed")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    linked = link_near_duplicates(keyed.select(F.col("row").alias("doc_id"), "document.text"), width=5, threshold_percent=80)
    members = linked.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    return keyed.join(kept, "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    held = docs.select(F.struct("*").alias("document"), "text")
    marked = mark_contamination(held, spark.read.parquet(f"{data_dir}/benchmark.parquet"), width=10)
    return marked.where("n_hit = 0").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; documents stay."""
    found = scan_secrets(docs, shared_folder(spark, "secrets"))
    found = found.withColumn("text", redact("text", "secrets"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into full sequences of 1,024."""
    return pack_documents(docs, length=1024)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def _finished(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.parquet(f"{path}-finished").isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents table of data_dir; returns the packed pieces.

    Stages are stored in ``folder``, by default a new one in the checkpoint directory. After a failure, pass the
    folder of the stopped run to go on after its last finished stage.
    """
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), folder or shared_folder(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not _finished(spark, path):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
            spark.range(1).write.mode("overwrite").parquet(f"{path}-finished")
        docs = spark.read.parquet(path)
    return docs
