"""Stored tables: versioned parquet directories with a commit log.

A build writes its rows to a fresh ``v=<version>`` directory and only then
commits the version, in a folder of its own under ``_commits``, so builds that
run at the same time never touch each other's files.  Readers take the newest committed
version, so a build stopped half way leaves an orphan directory that nobody
reads, and the previous table stays visible until the new one is complete.
Old versions are kept; removing them is an administrative decision.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_version() -> str:
    """A version id that sorts by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


COMMIT = "version string, path string, schema string, format string, inputs string, committed_at timestamp"


class Commit(NamedTuple):
    """A committed version; ``inputs`` is the fingerprint of the sources it was built from, if the writer gave one."""

    version: str
    path: str
    schema: StructType
    format: str
    inputs: str | None


def _commit_log(root: str, name: str) -> str:
    return f"{root}/{name}/_commits"


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    partition_by: Sequence[str] | None = None,
    version: str | None = None,
    fmt: str = "parquet",
    inputs: str | None = None,
) -> str:
    """Write ``df`` as a new committed version of table ``name``; return its path."""
    version = version or new_version()
    path = f"{root}/{name}/v={version}"
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    commit = spark.createDataFrame(
        [(version, path, df.schema.json(), fmt, inputs)], "version string, path string, schema string, format string, inputs string"
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("overwrite").parquet(f"{_commit_log(root, name)}/{version}")
    return path


def write_table_as(df: DataFrame, root: str, name: str, fmt: str) -> str:
    """Write ``df`` as a new committed version in another format (json, csv)."""
    return write_table(df, root, name, fmt=fmt)


def latest_version(spark: SparkSession, root: str, name: str) -> Commit | None:
    """The newest committed version, or None."""
    try:
        row = spark.read.schema(COMMIT).parquet(f"{_commit_log(root, name)}/*").orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the table was never built
    if row is None:
        return None
    return Commit(row["version"], row["path"], StructType.fromJson(json.loads(row["schema"])), row["format"] or "parquet", row["inputs"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name``, columns in written order."""
    found = latest_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return read_version(spark, found)


def read_version(spark: SparkSession, commit: Commit) -> DataFrame:
    """One committed version, columns in written order."""
    reader = spark.read.schema(commit.schema).format(commit.format)
    if commit.format == "csv":
        reader = reader.option("header", True)
    return reader.load(commit.path).select(*commit.schema.fieldNames())
