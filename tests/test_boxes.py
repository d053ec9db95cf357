"""Places laid out by location: a region's rows are complete and come from few files."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans.context import Run
from sitescope.sources.boxes import files_in_box, read_box, write_boxes


def test_a_region_reads_few_files(spark, tmp_path):
    root = str(tmp_path)
    points = spark.range(40_000).select("id", (F.rand(1) * 360 - 180).alias("lon"), (F.rand(2) * 180 - 90).alias("lat"))
    city = spark.range(20_000).select("id", F.lit(-122.4).alias("lon"), (37.7 + F.rand(3) / 10).alias("lat"))
    edges = spark.createDataFrame([(1, 180.0, 90.0), (2, -180.0, -90.0), (3, None, 1.0)], "id long, lon double, lat double")
    table = points.union(city).union(edges)
    write_boxes(table, "lon", "lat", root, "points", files=64)
    every = len(glob.glob(f"{root}/points/files/*/*.parquet"))
    for box, most in (((5.0, 40.0, 15.0, 50.0), 8), ((-122.5, 37.6, -122.3, 37.9), 32), ((179.0, 89.0, 180.0, 90.0), 4)):
        found = read_box(spark, root, "points", table, "lon", "lat", box)
        inside = table.where(F.col("lon").between(box[0], box[2]) & F.col("lat").between(box[1], box[3]))
        assert found.count() > 0 and found.exceptAll(inside).isEmpty() and inside.exceptAll(found).isEmpty()
        assert len(files_in_box(spark, root, "points", box)) <= most < every
    assert read_box(spark, root, "points", table, "lon", "lat", (200.0, 0.0, 210.0, 1.0)).isEmpty()


def test_region_places_equal_staged_places(spark, sf0001):
    found = jobs.places_by_location(spark, sf0001)
    staged = Run.of(spark, sf0001).staged_places
    assert found.columns == staged.columns
    assert found.exceptAll(staged).isEmpty() and staged.exceptAll(found).isEmpty()
