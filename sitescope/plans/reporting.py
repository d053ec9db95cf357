"""Dashboard computations over the stored mart: filters, summaries and top-k.

All of them stay DataFrames; only one-row domains are evaluated as scalar
subqueries, so nothing but small results ever reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions import geo
from sitescope.operators.stats import exact_percentiles

EXTRACT_COLUMNS = [
    "census_block_group", "state", "county", "geometry", "geometry_json", "total_population",
    "pop_age_18_54", "pct_prime_gym_age", "median_household_income", "employed_population",
    "demand_score", "is_high_demand_area", "gyms_within_1_mile", "gyms_within_half_mile",
    "distance_to_nearest_gym_meters", "distance_to_nearest_gym_miles", "accessibility_rating",
    "is_underserved", "opportunity_score", "opportunity_tier",
]

TOP_COLUMNS = [
    "census_block_group", "total_population", "median_household_income", "gyms_within_half_mile",
    "distance_to_nearest_gym_miles", "opportunity_tier", "opportunity_score",
]


def rank_opportunities(df: DataFrame) -> DataFrame:
    """Best opportunity first, ties by the smaller key."""
    return df.orderBy(F.desc("opportunity_score"), F.asc("census_block_group"))


def mart_extract(mart: DataFrame) -> DataFrame:
    """Twenty flat columns, geometry written back as GeoJSON, best score first."""
    out = mart.withColumn("geometry", geo.geography_to_geojson("geography")).select(*EXTRACT_COLUMNS)
    return rank_opportunities(out)


def filter_domains(mart: DataFrame) -> DataFrame:
    """One row: sorted distinct tiers, largest population and largest distance."""
    return mart.agg(
        F.sort_array(F.collect_set("opportunity_tier")).alias("tiers"),
        F.max("total_population").alias("max_population"),
        F.max("distance_to_nearest_gym_miles").alias("max_miles"),
    )


def exclude_areas(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Rows whose key equals no listed key exactly."""
    listed = exclusions.select("census_block_group").filter(F.col("census_block_group").isNotNull())
    return df.join(listed, "census_block_group", "left_anti")


def explore_filter(
    extract: DataFrame,
    mart: DataFrame,
    exclusions: DataFrame | None,
    *,
    tiers: Sequence[str] | None = None,
    min_population: int = 0,
    max_miles: float | None = None,
) -> DataFrame:
    """The dashboard filter: tier set, minimum population, maximum rounded miles.

    Defaults follow the unfiltered mart: every tier present and its largest
    distance, both taken as scalar subqueries over ``mart``.  A NULL distance
    fails the distance test.  ``exclusions`` (a table of keys) is applied
    when given.
    """
    if tiers is None:
        tier_ok = F.array_contains(
            mart.agg(F.collect_set("opportunity_tier")).scalar(), F.col("opportunity_tier")
        )
    else:
        tier_ok = F.col("opportunity_tier").isin(*tiers)
    limit: Column = (
        mart.agg(F.max("distance_to_nearest_gym_miles")).scalar() if max_miles is None else F.lit(float(max_miles))
    )
    kept = extract.filter(
        F.coalesce(tier_ok, F.lit(False))
        & (F.col("total_population") >= min_population)
        & (F.col("distance_to_nearest_gym_miles") <= limit)
    )
    if exclusions is not None:
        kept = exclude_areas(kept, exclusions)
    return kept


def kpi_summary(filtered: DataFrame, mart: DataFrame) -> DataFrame:
    """Headline numbers of a filtered view against the whole mart."""
    whole = mart.agg(F.count(F.lit(1))).scalar()
    return filtered.agg(
        F.count(F.lit(1)).alias("areas"),
        F.coalesce(F.sum("total_population"), F.lit(0)).cast("bigint").alias("total_population"),
        F.avg("gyms_within_half_mile").alias("avg_gyms_half_mile"),
        F.count_if(F.col("is_underserved")).alias("underserved_areas"),
    ).select(
        "areas",
        (F.col("areas") - whole).cast("bigint").alias("areas_delta"),
        "total_population",
        "avg_gyms_half_mile",
        "underserved_areas",
    )


def tier_summary(filtered: DataFrame) -> DataFrame:
    """Per tier: areas, residents and mean score rounded half to even."""
    return filtered.groupBy("opportunity_tier").agg(
        F.count(F.lit(1)).alias("areas"),
        F.coalesce(F.sum("total_population"), F.lit(0)).cast("bigint").alias("population"),
        F.bround(F.avg("opportunity_score"), 0).alias("avg_score"),
    )


def rating_summary(filtered: DataFrame) -> DataFrame:
    """Per accessibility rating: areas and residents."""
    return filtered.groupBy("accessibility_rating").agg(
        F.count(F.lit(1)).alias("areas"),
        F.coalesce(F.sum("total_population"), F.lit(0)).cast("bigint").alias("population"),
    )


def top_opportunities(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows by score (ties to the smaller key), seven columns."""
    return rank_opportunities(filtered).limit(k).select(*TOP_COLUMNS)


def metric_domain(filtered: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Colour-scale bounds per metric: score 5th-95th percentile, others 0 to max.

    The exact percentile interpolates between order statistics at p*(n-1)
    (see ``exact_percentiles``); ``approximate`` uses ``percentile_approx``
    with the given accuracy, one pass with a fixed-size sketch.
    """
    if approximate:
        q = filtered.agg(F.percentile_approx("opportunity_score", [0.05, 0.95], accuracy).alias("q")).first()["q"]
        bounds = q if q is not None else [None, None]
    else:
        q = exact_percentiles(filtered, "opportunity_score", [0.05, 0.95]).first()
        bounds = [q["p0"], q["p1"]] if q is not None else [None, None]
    # The percentiles are one row; they enter the result as literals.
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    row = filtered.agg(
        F.max("gyms_within_half_mile").cast("double").alias("max_inner"),
        F.max("distance_to_nearest_gym_miles").alias("max_miles"),
    ).select(lo.cast("double").alias("q0"), hi.cast("double").alias("q1"), "max_inner", "max_miles")

    def zero_or_null(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))

    return row.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("opportunity_score").alias("metric"),
                    F.col("q0").alias("vmin"),
                    F.col("q1").alias("vmax"),
                ),
                F.struct(
                    F.lit("gyms_within_half_mile").alias("metric"),
                    zero_or_null("max_inner").alias("vmin"),
                    F.col("max_inner").alias("vmax"),
                ),
                F.struct(
                    F.lit("distance_to_nearest_gym_miles").alias("metric"),
                    zero_or_null("max_miles").alias("vmin"),
                    F.col("max_miles").alias("vmax"),
                ),
            )
        )
    )


# Columns of the filtered-view export and their display headers, in order.
EXPORT_HEADERS = (
    ("census_block_group", "Census Block"),
    ("opportunity_tier", "Opportunity"),
    ("total_population", "Population"),
    ("gyms_within_half_mile", "Gyms (0.5mi)"),
    ("gyms_within_1_mile", "Gyms (1mi)"),
    ("distance_to_nearest_gym_miles", "Distance (mi)"),
    ("accessibility_rating", "Accessibility"),
    ("median_household_income", "Med Income"),
    ("opportunity_score", "Opportunity Score"),
)


def export_table(filtered: DataFrame) -> DataFrame:
    """The nine exported columns of a filtered view under their display headers."""
    return filtered.select(*[F.col(c).alias(h) for c, h in EXPORT_HEADERS])
