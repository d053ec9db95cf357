"""Staged models: areas, demographics, places, facilities and demand.

Each function is ``DataFrame -> DataFrame``; the sources are read by the
caller with only the columns these functions touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import geo, scoring

AREA_CODE_COLUMNS = ["census_block_group", "state", "county", "state_fips", "county_fips", "tract_code", "block_group"]


def parse_boundaries(block_groups: DataFrame) -> DataFrame:
    """Every distinct boundary row with its parse: geography, reason, vertex_count.

    Rows sharing a block-group key are exact copies, so de-duplicating on the
    key alone keeps one of each; the partial aggregate runs before the
    shuffle, so a key copied many times costs one row per task.
    """
    return geo.parse_geojson(block_groups.dropDuplicates(["census_block_group"]), "geometry")


def region_areas(block_groups: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """The region's block groups, state and county matched exactly."""
    r = cfg.region
    return block_groups.filter((F.col("state") == r.state) & (F.col("county") == r.county))


def stage_areas(block_groups: DataFrame, cfg: AnalysisConfig | None = DEFAULTS) -> DataFrame:
    """Areas with parsed boundaries; ``cfg=None`` keeps every state and county.

    The region filter runs on the raw rows, before any JSON is parsed, so the
    scan pushes it down and other counties are never parsed.
    """
    rows = block_groups if cfg is None else region_areas(block_groups, cfg)
    return parse_boundaries(rows).select(
        *AREA_CODE_COLUMNS,
        F.col("geometry").alias("geometry_json"),
        "geography",
    )


def demographic_columns(cfg: AnalysisConfig = DEFAULTS) -> dict[str, list[str]]:
    """The census columns each table contributes."""
    return {
        "age_sex": ["census_block_group", cfg.total_column, *cfg.cohort_columns],
        "household_income": ["census_block_group", cfg.income_column],
        "labor_force": ["census_block_group", cfg.employed_column],
    }


def stage_demographics(age: DataFrame, income: DataFrame, employment: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """One row per age row: population, cohort, income, employment and share."""
    cohort = sum((F.coalesce(F.col(c), F.lit(0)) for c in cfg.cohort_columns), F.lit(0).cast("bigint"))
    a = age.select(
        "census_block_group",
        F.col(cfg.total_column).alias("total_population"),
        cohort.cast("bigint").alias("pop_age_18_54"),
    )
    i = income.select("census_block_group", F.col(cfg.income_column).alias("median_household_income"))
    e = employment.select("census_block_group", F.col(cfg.employed_column).alias("employed_population"))
    return (
        a.join(i, "census_block_group", "left")
        .join(e, "census_block_group", "left")
        .select(
            "census_block_group",
            "total_population",
            "pop_age_18_54",
            "median_household_income",
            "employed_population",
            scoring.cohort_share("pop_age_18_54", "total_population").alias("pct_prime_gym_age"),
        )
    )


PLACE_COLUMNS = [
    "id", "geometry", "names", "categories", "basic_category",
    "addresses", "phones", "websites", "operating_status", "confidence",
]


def flatten_places(places: DataFrame) -> DataFrame:
    """Flat place rows: first name, category, contact details and coordinates."""
    return places.select(
        F.col("id").alias("place_id"),
        F.col("geometry").alias("geography"),
        F.col("names.primary").alias("place_name"),
        F.get(F.col("names.common"), 0)["primary"].alias("common_name"),
        F.col("categories.primary").alias("primary_category"),
        "basic_category",
        F.get(F.col("addresses"), 0)["freeform"].alias("address"),
        F.get(F.col("phones"), 0).alias("phone"),
        F.get(F.col("websites"), 0).alias("website"),
        "operating_status",
        F.col("confidence").alias("confidence_score"),
        F.col("geometry.lon").alias("longitude"),
        F.col("geometry.lat").alias("latitude"),
    )


def stage_places(places: DataFrame, cfg: AnalysisConfig | None = DEFAULTS) -> DataFrame:
    """Places with a point, flattened; inside the region's box unless ``cfg`` is None.

    The box filter is written on the nested ``geometry`` fields so parquet
    pushes it into the scan.
    """
    kept = places.filter(F.col("geometry").isNotNull() & F.col("geometry.lon").isNotNull() & F.col("geometry.lat").isNotNull())
    if cfg is not None:
        r = cfg.region
        kept = kept.filter(
            F.col("geometry.lon").between(r.min_lon, r.max_lon) & F.col("geometry.lat").between(r.min_lat, r.max_lat)
        )
    return flatten_places(kept)


FACILITY_COLUMNS = [
    "place_id", "display_name", "basic_category", "primary_category", "address", "phone", "website",
    "operating_status", "confidence_score", "geography", "longitude", "latitude", "gym_type",
]


def select_facilities(staged_places: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Open places of the configured category, with display name and type."""
    return staged_places.filter(
        scoring.is_category("basic_category", "primary_category", cfg) & scoring.is_open("operating_status", cfg)
    ).select(
        "place_id",
        F.coalesce("common_name", "place_name").alias("display_name"),
        "basic_category",
        "primary_category",
        "address",
        "phone",
        "website",
        "operating_status",
        "confidence_score",
        "geography",
        "longitude",
        "latitude",
        scoring.facility_type("basic_category", cfg).alias("gym_type"),
    )


DEMAND_COLUMNS = [
    "census_block_group", "state", "county", "geography", "geometry_json", "total_population",
    "pop_age_18_54", "pct_prime_gym_age", "median_household_income", "employed_population",
    "demand_score", "is_high_demand_area",
]


def score_demand(demographics: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Add demand score and high-demand flag to rows carrying the demographic columns."""
    return demographics.withColumn(
        "demand_score", scoring.demand_score("pop_age_18_54", "median_household_income", "employed_population", cfg)
    ).withColumn(
        "is_high_demand_area",
        scoring.is_high_demand("pop_age_18_54", "median_household_income", "employed_population", cfg),
    )


def demand_metrics(areas: DataFrame, demographics: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Populated areas with demographics, demand score and flag.

    The left join followed by ``total_population > 0`` is planned as an inner
    join, so areas without demographics drop out.
    """
    joined = areas.join(demographics, "census_block_group", "left").filter(F.col("total_population") > 0)
    return score_demand(joined, cfg).select(*DEMAND_COLUMNS)
