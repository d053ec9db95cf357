"""Facility counts of every area, kept current while place updates arrive.

Each micro-batch works out which places changed, and counts anew only the areas near a point where a
facility appeared or went. Places and counts are kept as changed rows per batch (``KeyedLog``), so the
result depends neither on the order of files nor on restarts, and other jobs can read the counts at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import scoring
from sitescope.operators import spatial
from sitescope.operators.lineage import materialize
from sitescope.sources.schemas import PLACES
from sitescope.streaming.keyed_log import KeyedLog

PLACE_FIELDS = ["id", "geometry", "categories", "basic_category", "operating_status", "update_time"]
PLACE_STATE = "place_id string, update_time timestamp, points array<struct<longitude: double, latitude: double>>"
COUNTS = "census_block_group string, within_half_mile bigint, within_1_mile bigint"


def newest_listings(places: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Per place id its newest update time and the points where its rows of that time are open facilities.

    A place that is closed, moved or recategorised in its newest rows has no point at the old place.
    """
    point = F.struct(F.col("geometry.lon").alias("longitude"), F.col("geometry.lat").alias("latitude"))
    serves = scoring.is_category("basic_category", "categories.primary", cfg) & scoring.is_open("operating_status", cfg)
    located = F.col("geometry.lon").isNotNull() & F.col("geometry.lat").isNotNull()
    at_time = places.groupBy(F.col("id").alias("place_id"), "update_time").agg(F.collect_set(F.when(serves & located, point)).alias("points"))
    newest = F.max_by(F.struct("update_time", "points"), F.struct(F.col("update_time").isNotNull(), "update_time"))
    return at_time.groupBy("place_id").agg(newest.alias("row")).select("place_id", "row.*")


def _changes(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """Places whose state the arrived rows change, with the points that they had before (``old_points``)."""
    old = known.select("place_id", F.col("update_time").alias("old_time"), F.col("points").alias("old_points"), F.lit(True).alias("known"))
    both = arrived.join(old, "place_id", "left")
    same_time = F.col("update_time").eqNullSafe(F.col("old_time"))
    newer = F.col("known").isNull() | (F.col("old_time").isNull() & F.col("update_time").isNotNull()) | (F.col("update_time") > F.col("old_time"))
    added = F.size(F.array_except("points", "old_points")) > 0
    both = both.where(F.coalesce(newer, F.lit(False)) | (same_time & added))
    points = F.when(F.col("known") & same_time, F.array_union("points", "old_points")).otherwise(F.col("points"))
    return both.select("place_id", "update_time", points.alias("points"), F.coalesce("old_points", F.array().cast("array<struct<longitude: double, latitude: double>>")).alias("old_points"))


class CoverageStream:
    """Keeps the counts of ``areas`` (census_block_group, centroid_lon, centroid_lat) in the given folder.

    The areas must stay the same as long as the folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str, areas: DataFrame, cfg: AnalysisConfig = DEFAULTS):
        self.spark, self.folder, self.areas, self.cfg = spark, folder, areas, cfg
        self.places = KeyedLog(spark, f"{folder}/places", "place_id", PLACE_STATE)
        self.counts = KeyedLog(spark, f"{folder}/counts", "census_block_group", COUNTS)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Bring places and counts up to date with one micro-batch."""
        changed = materialize(_changes(newest_listings(batch, self.cfg), self.places.before(batch_id)))
        self.places.write(changed, batch_id)
        moved = F.array_union(F.array_except("points", "old_points"), F.array_except("old_points", "points"))
        touched = changed.select(F.explode(moved).alias("point")).select("point.*").distinct()
        # The first batch counts all areas, so that those without facilities have their zeros.
        near = spatial.points_near(self.areas, touched, self.cfg.outer_radius_m, "centroid_lon", "centroid_lat") if batch_id else self.areas
        near = materialize(near)
        facilities = self.places.before(batch_id + 1).select("place_id", F.explode("points").alias("point")).select("place_id", "point.*")
        facilities = spatial.points_near(facilities, near.select(F.col("centroid_lon").alias("longitude"), F.col("centroid_lat").alias("latitude")), self.cfg.outer_radius_m)
        counted = spatial.counts_within(near, facilities, (self.cfg.inner_radius_m, self.cfg.outer_radius_m))
        counts = near.select("census_block_group").join(counted, "census_block_group", "left")
        counts = counts.select("census_block_group", *[F.coalesce(f"within_{i}", F.lit(0)).cast("bigint").alias(n) for i, n in enumerate(("within_half_mile", "within_1_mile"))])
        self.counts.write(counts, batch_id)

    def run(self, source_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
        """Take in all files that have arrived in ``source_dir`` since the last run; returns the current coverage."""
        files = self.spark.readStream.schema(PLACES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
        stream = files.select(*PLACE_FIELDS).writeStream.foreachBatch(self.take)
        stream.option("checkpointLocation", f"{self.folder}/progress").trigger(availableNow=True).start().awaitTermination()
        return self.coverage()

    def coverage(self) -> DataFrame:
        """One row per area: facilities within half a mile and a mile, and the rating that follows."""
        return self.counts.current().withColumn("accessibility_rating", scoring.accessibility_rating("within_half_mile", "within_1_mile"))
