"""Table maintenance: incremental loads, retention, masking, schema drift, layout."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from sitescope.operators.lineage import ordered_parts
from sitescope.operators.timeseries import latest_per_key
from sitescope.plans.monitoring import FEED_COLUMNS
from sitescope.sources import days as by_day
from sitescope.sources import store

# Batches are named by their arrived file.
BATCH = "source_file"


def incremental_upsert(spark: SparkSession, feed: DataFrame, target_path: str) -> DataFrame:
    """Load new feed batches into the per-key target at ``target_path``.

    Batches are the distinct ``source_file`` values, taken in name order.
    Before a batch, M is the target's greatest ``updated_at``; the batch
    contributes its rows with ``updated_at > M`` (all rows into an empty
    target), and per key the newest of them replaces the target row.  Rows
    not newer than M are skipped, so late rows are lost by design.

    Because a batch with anything newer than M raises the target maximum to
    its own maximum, M before each batch is the running maximum of the
    earlier batches' maxima: the whole load is one set-based pass, whatever
    the number of batches.

    A load stores what each batch changed, the list of batches taken so far and the
    current target, and the commit of the last one makes all three count.  A load that stops before
    leaves files that nobody reads, and the next one takes its batches again.  A further load reads the
    list and the current target, never earlier changes.  Returns the current target, one row per key.
    """
    load = store.new_version()
    last = store.latest_version(spark, target_path, "current")
    rows, start, current, taken_before = feed, None, None, None
    if last is not None:
        current = store.read_table(spark, target_path, "current")
        taken_before = _batches(spark, target_path, last[0])
        rows = rows.join(taken_before.select(BATCH), BATCH, "left_anti")
        start = current.agg(F.max("updated_at")).scalar()
    batches = ordered_parts(rows.groupBy(BATCH).agg(F.max("updated_at").alias("_newest")), BATCH)
    if batches.isEmpty() and current is not None:
        return current
    # One row per part: how far all parts before it reach.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = batches.groupBy("_part").agg(F.max("_newest").alias("_top")).select("_part", F.max("_top").over(before).alias("_before"))
    earlier = Window.partitionBy("_part").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    bound = F.greatest(F.max("_newest").over(earlier), F.col("_before"), F.lit(start).cast("timestamp"))
    limits = batches.join(parts, "_part").select(BATCH, bound.alias("_m"))
    taken = rows.join(limits, BATCH).filter(F.col("_m").isNull() | (F.col("updated_at") > F.col("_m")))
    best = F.max_by(F.struct(*FEED_COLUMNS), F.struct("updated_at", "change_id"))
    changes = taken.groupBy(BATCH, "census_block_group").agg(best.alias("_r")).select("_r.*", BATCH)
    path = f"{target_path}/changes/load={load}"
    changes.write.parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    names = batches.select(BATCH, F.lit(load).alias("load"))
    (names if taken_before is None else names.unionByName(taken_before)).write.parquet(f"{target_path}/batches/load={load}")
    merged = changes.select(*FEED_COLUMNS) if current is None else changes.select(*FEED_COLUMNS).unionByName(current)
    merged = latest_per_key(merged, "census_block_group", ["updated_at", "change_id"], FEED_COLUMNS)
    store.write_table(merged, target_path, "current", version=load)
    return store.read_table(spark, target_path, "current")


def _batches(spark: SparkSession, target_path: str, load: str) -> DataFrame:
    """The batches taken up to a load, each with the load that took it."""
    return spark.read.schema(f"{BATCH} string, load string").parquet(f"{target_path}/batches/load={load}")


def target_after(spark: SparkSession, target_path: str, batch: str) -> DataFrame:
    """The target's version named ``batch``: its rows once that batch and those named before it were in."""
    version, _, schema, *_ = store.latest_version(spark, target_path, "current")
    taken = _batches(spark, target_path, version).where(F.col(BATCH) <= batch)
    changes = spark.read.schema(StructType([*schema.fields]).add(BATCH, "string").add("load", "string"))
    changes = changes.parquet(f"{target_path}/changes").join(taken, [BATCH, "load"], "left_semi")
    return latest_per_key(changes, "census_block_group", ["updated_at", "change_id"], FEED_COLUMNS)


def apply_retention(feed: DataFrame, ts: str, as_of: datetime, days: int, root: str, name: str, inputs: str) -> DataFrame:
    """The stored feed without rows whose ``ts`` is more than ``days`` before ``as_of``.

    The feed is kept by day (``sources.days``): it is taken in when its source has changed (``inputs``), and
    then whole days expire without a rewrite. The previous version stays until the new one is committed.
    """
    spark, stored = feed.sparkSession, store.latest_version(feed.sparkSession, root, f"{name}/versions")
    if stored is None or stored.inputs != inputs:
        by_day.write_days(feed, ts, root, name, inputs)
    by_day.drop_before(spark, ts, as_of - timedelta(days=days), root, name)
    return by_day.read_days(spark, root, name, feed)


def mask_contacts(places: DataFrame, salt: str) -> DataFrame:
    """Phones and address free-form text replaced by salted SHA-256 hex digests.

    Equal inputs give equal digests, so masked columns still join and count;
    NULLs, array lengths, element order and other fields are kept.
    """
    def digest(c):
        return F.sha2(F.concat(F.lit(salt), c), 256)

    return places.withColumn("phones", F.transform("phones", digest)).withColumn(
        "addresses",
        F.transform("addresses", lambda a: F.when(a.isNotNull(), a.withField("freeform", digest(a["freeform"])))),
    )


def column_drift(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Columns added, removed or retyped by ``batch`` relative to ``target``."""
    spark = batch.sparkSession
    t = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    rows = (
        [(c, "added", None, b[c]) for c in b if c not in t]
        + [(c, "removed", t[c], None) for c in t if c not in b]
        + [(c, "retyped", t[c], b[c]) for c in b if c in t and t[c] != b[c]]
    )
    return spark.createDataFrame(rows, "column_name string, change string, target_type string, batch_type string")


def sync_columns(target: DataFrame, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Target rows merged with the batch, following the batch's columns.

    Columns the batch adds appear (NULL on older rows), columns it drops
    disappear, and per key the newest row by ``order`` wins.
    """
    merged = target.unionByName(batch, allowMissingColumns=True).select(*batch.columns)
    return latest_per_key(merged, key, order, batch.columns)


def clustered_layout(df: DataFrame, partition_col: str, order: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted for a ``partitionBy(partition_col)`` write.

    Range partitioning on the full sort key spreads a large state over many
    tasks, and the local sort (partition column first) satisfies the file
    writer's ordering, so each file holds one state's rows in ``order``.
    """
    keys = [partition_col, *order]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
