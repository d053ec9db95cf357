"""Stored tables: parallel writers, formats and readers in a new process."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from sitescope.plans import layers
from sitescope.sources import store


def test_parallel_writers_all_commit(spark, tmp_path):
    root = str(tmp_path)
    write = lambda i: store.write_table(spark.createDataFrame([(i,)], "x int"), root, "t")
    with ThreadPoolExecutor(4) as pool:
        paths = list(pool.map(write, range(12)))
    assert len(set(paths)) == 12
    assert spark.read.parquet(f"{root}/t/_commits/*").count() == 12
    assert store.read_table(spark, root, "t").count() == 1


def test_reads_back_other_formats(spark, tmp_path):
    for fmt in ("csv", "json", "parquet"):
        store.write_table(spark.createDataFrame([(1, "a,b")], "x int, y string"), str(tmp_path), fmt, fmt=fmt)
        assert [tuple(r) for r in store.read_table(spark, str(tmp_path), fmt).collect()] == [(1, "a,b")]


def test_colours_of_each_metric(spark):
    ends = {"opportunity_score": ("#ff0000", "#ffff00", "#008000"), "gyms_within_half_mile": ("#ff0000", "#ffd200", "#008000"), "distance_to_nearest_gym_miles": ("#008000", "#ffd200", "#ff0000")}
    domain = spark.createDataFrame([(m, 0.0, 2.0) for m in ends], "metric string, vmin double, vmax double")
    for metric, colours in ends.items():
        rows = spark.createDataFrame([(str(i), float(i)) for i in range(3)], f"census_block_group string, {metric} double")
        found = layers.choropleth_layer(rows, domain, metric).orderBy("census_block_group").collect()
        assert tuple(r["fill_color"] for r in found) == colours
