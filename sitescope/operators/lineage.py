"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint directory and read from there.

    A reliable checkpoint writes the data in a second job after the first
    one computes it; persisting first lets that write read the computed
    blocks instead of running the plan again.  The cache is released once
    the checkpoint exists, and the returned frame depends only on the
    checkpoint files, so a lost executor costs a re-read, not a recompute.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def ordered_parts(df: DataFrame, *keys) -> DataFrame:
    """``df`` stored in parts that follow each other in the order of ``keys``, with the part's number in ``_part``.

    Running totals and ranks over all rows then need a window within each part and one small row per
    part, never all rows in one task.  Rows equal in ``keys`` share a part.
    """
    return materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
