"""What surrounds an area: its mix of places, and how many facilities areas of its kind have."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import scoring
from sitescope.operators.containment import counts_in_areas, points_in_areas
from sitescope.operators.lineage import materialize
from sitescope.plans import mart as mart_plan

KEY = "census_block_group"

#: Areas are estimated in this many groups, each by a model of all others.
FOLDS = 5
#: Distances in metres within which other places are counted.
RINGS = (402.0, 804.0, 1609.0, 3218.0)


def area_place_mix(boundaries: DataFrame, places: DataFrame, demographics: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Open places inside each boundary by lower-cased category, in total and per 1,000 residents.

    boundaries: key and geography. A place that lies in several areas counts in each.
    """
    located = places.where(scoring.is_open("operating_status", cfg) & F.col("geometry.lon").isNotNull() & F.col("geometry.lat").isNotNull())
    points = located.select("id", F.lower("basic_category").alias("basic_category"), F.col("geometry.lon").alias("lon"), F.col("geometry.lat").alias("lat"))
    ends = [f(c).alias(n) for c in ("lon", "lat") for f, n in ((F.min, c), (F.max, f"{c}_max"))]
    spots = materialize(points.groupBy("id", "basic_category").agg(*ends))
    one_spot = F.expr("lon = lon_max and lat = lat_max")
    counts = counts_in_areas(spots.where(one_spot), boundaries, KEY, "basic_category", "places")
    several = spots.where(~one_spot).select(F.col("id").alias("_id"), F.col("basic_category").alias("_category"))
    if not several.isEmpty():
        # A place listed at several spots of an area counts once, so these few are told apart by their ids.
        listed = points.join(several, F.col("id").eqNullSafe(F.col("_id")) & F.col("basic_category").eqNullSafe(F.col("_category")), "left_semi")
        inside = points_in_areas(listed.distinct(), boundaries, KEY)
        counts = counts.union(inside.groupBy(KEY, "basic_category").agg(F.count_distinct("id").alias("places")))
        counts = counts.groupBy(KEY, "basic_category").agg(F.sum("places").alias("places"))
    per_1000 = F.when(F.col("total_population") > 0, 1000.0 * F.col("places") / F.col("total_population"))
    return counts.join(demographics.select(KEY, "total_population"), KEY, "left").withColumn("places_per_1000", per_1000)


def other_places(places: DataFrame, facilities: DataFrame) -> DataFrame:
    """Places of which no listing is a facility, in the form that distances to facilities are taken in."""
    return places.join(facilities.select("place_id").distinct(), "place_id", "left_anti").select(
        "place_id", F.col("place_name").alias("display_name"), F.col("basic_category").alias("gym_type"), "longitude", "latitude"
    )


def expected_facilities(mart: DataFrame, centroids: DataFrame, others: DataFrame) -> DataFrame:
    """Facilities within a mile of each area, and how many areas with such residents and surroundings have.

    Random forests learn the number from census measures and from the places nearby that aren't
    facilities. Areas are dealt to groups by a hash of their key, and a group is estimated by a forest that has
    not seen it. A missing measure is a value of its own.
    """
    measures = ["total_population", "pop_age_18_54", "pct_prime_gym_age", "median_household_income", "employed_population"]
    areas = mart.where("geography is not null")
    located = centroids.join(areas.select(KEY), KEY, "left_semi").select(KEY, "centroid_lon", "centroid_lat")
    around = mart_plan.coverage(located, others, RINGS, nearest=False)
    counts = [f"within_{i}" for i in range(len(RINGS))]
    rows = areas.select(KEY, F.col("gyms_within_1_mile").alias("facilities"), *measures).join(around.select(KEY, *counts), KEY, "left")
    rows = rows.fillna(-1, measures).fillna(0, counts).withColumn("fold", F.pmod(F.xxhash64(KEY), F.lit(FOLDS)))
    rows = materialize(rows)
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=[*measures, *counts], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="facilities", predictionCol="expected_facilities", numTrees=60, maxDepth=8, minInstancesPerNode=3, featureSubsetStrategy="0.5", seed=7),
    ])
    estimated = []
    for fold in range(FOLDS):
        known, asked = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        # Without any other area there is nothing to expect.
        estimated.append(asked.withColumn("expected_facilities", F.lit(0.0)) if known.isEmpty() else forest.fit(known).transform(asked).drop("features"))
    return reduce(DataFrame.unionByName, estimated).select(
        KEY, "facilities", "expected_facilities", (F.col("expected_facilities") - F.col("facilities")).alias("shortfall")
    )
