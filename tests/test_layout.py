"""The clustered mart: same rows as the mart, partitioned by state, pruned on read."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans.context import Run
from sitescope.sources import store


def test_clustered_mart_layout(spark, sf001):
    mart = jobs.accessibility_mart(spark, sf001)
    clustered = jobs.clustered_mart(spark, sf001)
    assert clustered.columns == mart.columns
    assert clustered.exceptAll(mart).count() == 0 and mart.exceptAll(clustered).count() == 0

    run = Run.of(spark, sf001)
    _, path, *_ = store.latest_version(spark, run.root, "clustered_mart")
    local = path[len("file:"):] if path.startswith("file:") else path
    assert glob.glob(os.path.join(local, "state=*"))
    plan = clustered.filter(F.col("state") == "CA")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "(state" in plan

    # Within each file rows follow county, tier and key.
    rows = spark.read.parquet(local).withColumn("_file", F.input_file_name()).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_file"], []).append((r["county"], r["opportunity_tier"], r["census_block_group"]))
    for seq in by_file.values():
        assert seq == sorted(seq)
