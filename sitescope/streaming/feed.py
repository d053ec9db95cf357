"""Structured Streaming over arriving change-feed files.

Both jobs read a directory of parquet files with a declared schema, keep
their progress and state in a checkpoint location, and write each
micro-batch's updated rows to a directory named by the batch id.  A replayed
micro-batch after a restart rewrites the same directory with the same rows,
so writes are idempotent; the current result is read back over all batch
directories.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sitescope.operators.timeseries import hours_between, latest_per_key, utc_hour
from sitescope.plans.monitoring import FEED_COLUMNS
from sitescope.sources.schemas import DEMOGRAPHIC_UPDATES

CHANGES_SCHEMA = "change_id bigint, hour_start timestamp, late boolean, batch_id bigint"


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .parquet(f"{output_dir}/batch_id={batch_id}")
        )

    return write


def _run(query_df: DataFrame, output_dir: str, checkpoint_dir: str, mode: str) -> None:
    query = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(_write_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(DEMOGRAPHIC_UPDATES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def ingest_latest(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, max_files_per_trigger: int = 50
) -> DataFrame:
    """Stream the feed into one latest row per key; return the current result.

    The streaming aggregate keeps, per key, the change with the greatest
    (updated_at, change_id); repeats and late rows are handled by that
    ordering alone, so no watermark is needed and state is one row per key.
    Each micro-batch emits only the keys it changed.
    """
    feed = _read_feed(spark, source_dir, max_files_per_trigger)
    best = F.max_by(F.struct(*[F.col(c) for c in FEED_COLUMNS]), F.struct("updated_at", "change_id"))
    latest = feed.groupBy("census_block_group").agg(best.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS]
    )
    _run(latest, output_dir, checkpoint_dir, "update")
    return current_latest(spark, output_dir)


def _written(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """All micro-batch outputs so far; empty before the first batch is written."""
    try:
        return spark.read.schema(schema).parquet(output_dir)
    except AnalysisException:  # no micro-batch has produced rows yet
        return spark.createDataFrame([], schema)


def current_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Newest row per key over all written micro-batches."""
    schema = StructType([DEMOGRAPHIC_UPDATES[c] for c in FEED_COLUMNS]).add("batch_id", LongType())
    written = _written(spark, output_dir, schema)
    return latest_per_key(written, "census_block_group", ["updated_at", "change_id"], FEED_COLUMNS)


def hourly_change_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    late_hours: float = 24.0,
    max_files_per_trigger: int = 50,
) -> DataFrame:
    """Count distinct changes and late changes per UTC hour of ``updated_at`` as files arrive.

    Each micro-batch stores its changes with three small columns and the counts are taken over all
    of them, each change once. Nothing depends on the order or the lateness of files, on restarts
    or on how files are split into batches, and the stream keeps no state. Returns the current counts.
    """
    late = hours_between(F.col("ingested_at"), F.col("updated_at")) > late_hours
    changes = _read_feed(spark, source_dir, max_files_per_trigger).select("change_id", utc_hour("updated_at").alias("hour_start"), late.alias("late"))
    _run(changes, output_dir, checkpoint_dir, "append")
    return current_hourly(spark, output_dir)


def current_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per hour, the distinct changes of all written micro-batches."""
    written = _written(spark, output_dir, StructType.fromDDL(CHANGES_SCHEMA))
    return (
        written.groupBy("change_id")
        .agg(F.min(F.struct("hour_start", "late")).alias("change"))
        .groupBy("change.hour_start")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("change.late")).alias("late_changes"))
    )
