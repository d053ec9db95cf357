"""Tables stored by day, from which old days can be dropped without writing the rest again.

Each day's rows lie in a folder of their own, and a committed version is a list of such folders. Dropping
days commits a shorter list; files are never changed, so readers of the previous version are not disturbed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.sources import store

DAY = "_day"


def _files(spark: SparkSession, root: str, name: str) -> str:
    return f"{root}/{name}/days/{store.new_version()}"


def _day_of(ts: str) -> Column:
    """Whole days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")


def write_days(df: DataFrame, ts: str, root: str, name: str, inputs: str | None = None) -> None:
    """Store ``df`` split by the UTC day of ``ts`` as a new version of table ``name``; rows without a time are left out."""
    spark, folder = df.sparkSession, _files(df.sparkSession, root, name)
    dated = df.where(F.col(ts).isNotNull()).withColumn(DAY, _day_of(ts))
    # Few files per day, but several tasks for a very busy one.
    dated.hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
    days = dated.select(DAY).distinct().select(DAY, F.concat(F.lit(f"{folder}/{DAY}="), F.col(DAY)).alias("path"))
    store.write_table(days.coalesce(1), root, f"{name}/versions", inputs=inputs)


def read_days(spark: SparkSession, root: str, name: str, like: DataFrame) -> DataFrame:
    """The newest version of the table; ``like`` gives the columns where no day is left."""
    paths = [r["path"] for r in store.read_table(spark, root, f"{name}/versions").select("path").collect()]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def drop_before(spark: SparkSession, ts: str, cutoff: datetime, root: str, name: str) -> None:
    """Commit a version without rows whose ``ts`` lies before ``cutoff``; only the cutoff's own day is written again, if it is cut."""
    last = store.latest_version(spark, root, f"{name}/versions")
    days = store.read_version(spark, last)
    micros = int((cutoff.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
    boundary, within = divmod(micros, 86_400_000_000)
    kept = days.where(F.col(DAY) >= boundary + (within > 0))
    split = days.where(F.col(DAY) == boundary).first() if within else None
    if split is not None:
        folder = f"{_files(spark, root, name)}/{DAY}={boundary}"
        spark.read.parquet(split["path"]).where(F.unix_micros(ts) >= micros).write.parquet(folder)
        kept = kept.unionByName(days.where(F.col(DAY) == boundary).withColumn("path", F.lit(folder)))
    store.write_table(kept.coalesce(1), root, f"{name}/versions", inputs=last.inputs)
