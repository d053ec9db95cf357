"""The accessibility mart: coverage, nearest facility and verdicts per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import geo, scoring
from sitescope.operators import spatial

MART_COLUMNS = [
    "census_block_group", "state", "county", "geography", "geometry_json", "total_population",
    "pop_age_18_54", "pct_prime_gym_age", "median_household_income", "employed_population",
    "demand_score", "is_high_demand_area", "gyms_within_1_mile", "gyms_within_half_mile",
    "distance_to_nearest_gym_meters", "distance_to_nearest_gym_miles", "nearest_gym",
    "accessibility_rating", "is_underserved", "opportunity_score", "opportunity_tier",
]

FACILITY_PAYLOAD = ["display_name", "gym_type"]


def area_centroids(parsed: DataFrame, key: str = "census_block_group") -> DataFrame:
    """Centroid and planar area (square degrees) of every valid geography."""
    valid = parsed.filter(F.col("geography").isNotNull()).select(key, "geography")
    return geo.with_centroid(valid).select(key, "centroid_lon", "centroid_lat", "area_sq_deg")


def facility_points(facilities: DataFrame) -> DataFrame:
    """The facility columns a distance job carries."""
    return facilities.select("place_id", *FACILITY_PAYLOAD, "longitude", "latitude")


def coverage(
    located: DataFrame,
    facilities: DataFrame,
    radii: tuple[float, ...],
    *,
    nearest: bool = True,
    key: str = "census_block_group",
    **join_opts,
) -> DataFrame:
    """Per located area: distinct ids within each radius and the nearest facility.

    Counts are taken cube by cube over arrays, and the nearest facility from its own search, so no table of
    pairs is built.  Returns
    ``key, within_0.., nearest_place_id, nearest_name, nearest_type,
    nearest_m`` (only ``key, within_0..`` without ``nearest``, and only areas
    with something in reach, so callers left-join and coalesce).
    """
    facs = facility_points(facilities)
    counts = spatial.counts_within(located, facs, radii, area_key=key, **join_opts)
    if not nearest:
        return counts
    found = spatial.nearest_facility(located, facs, area_key=key, payload=FACILITY_PAYLOAD)
    return found.join(counts, key, "left").select(
        key,
        *[F.coalesce(f"within_{i}", F.lit(0)).cast("bigint").alias(f"within_{i}") for i in range(len(radii))],
        F.col("place_id").alias("nearest_place_id"),
        F.col("display_name").alias("nearest_name"),
        F.col("gym_type").alias("nearest_type"),
        F.col("distance_m").alias("nearest_m"),
    )


def add_verdicts(df: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Rating, underserved flag, opportunity score and tier from counts and demand."""
    inner, outer = F.col("gyms_within_half_mile"), F.col("gyms_within_1_mile")
    return (
        df.withColumn("accessibility_rating", scoring.accessibility_rating(inner, outer))
        .withColumn("is_underserved", scoring.is_underserved("is_high_demand_area", inner, outer))
        .withColumn(
            "opportunity_score",
            scoring.opportunity_score("demand_score", "is_high_demand_area", inner, outer, cfg),
        )
        .withColumn("opportunity_tier", scoring.opportunity_tier("demand_score", inner))
    )


def locate(demand: DataFrame, key: str = "census_block_group") -> DataFrame:
    """Centroids of the areas with a geography."""
    return area_centroids(demand.select(key, "geography"), key).select(key, "centroid_lon", "centroid_lat")


def build_mart(
    demand: DataFrame,
    facilities: DataFrame,
    cfg: AnalysisConfig = DEFAULTS,
    *,
    located: DataFrame | None = None,
    **join_opts,
) -> DataFrame:
    """The mart: one row per demand area with counts, nearest facility and verdicts.

    Wide columns (GeoJSON text, parsed geography) never enter the distance
    work: only keys and centroids do, and the metrics are joined back to the
    demand rows at the end.  Areas with no geography or no facilities get
    counts 0 and a NULL nearest facility.  ``located`` may pass centroids
    already computed for a superset of the areas.
    """
    if located is None:
        located = locate(demand)
    else:
        located = located.join(demand.select("census_block_group"), "census_block_group", "left_semi")
    cover = coverage(located, facilities, (cfg.inner_radius_m, cfg.outer_radius_m), **join_opts)
    joined = demand.join(cover, "census_block_group", "left")
    nearest_gym = F.when(
        F.col("nearest_m").isNotNull(),
        F.struct(
            F.col("nearest_name").alias("name"),
            F.col("nearest_type").alias("type"),
            F.col("nearest_m").alias("distance_meters"),
        ),
    )
    mart = joined.select(
        *[c for c in demand.columns],
        F.coalesce("within_1", F.lit(0)).cast("bigint").alias("gyms_within_1_mile"),
        F.coalesce("within_0", F.lit(0)).cast("bigint").alias("gyms_within_half_mile"),
        F.col("nearest_m").alias("distance_to_nearest_gym_meters"),
        scoring.miles("nearest_m").alias("distance_to_nearest_gym_miles"),
        nearest_gym.alias("nearest_gym"),
    )
    return add_verdicts(mart, cfg).select(*MART_COLUMNS)
