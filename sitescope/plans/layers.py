"""Map-layer tables: fill colours and features any map client can draw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions import geo

# Colour stops of the opportunity scale, low to high: red, orange, yellow,
# lightgreen, green, as (r, g, b).
SCORE_STOPS = ((255, 0, 0), (255, 165, 0), (255, 255, 0), (144, 238, 144), (0, 128, 0))

RED, ORANGE, YELLOW, GREEN = (255, 0, 0), (255, 165, 0), (255, 255, 0), (0, 128, 0)
# More places nearby is better; a longer way is worse.
METRIC_STOPS = {
    "opportunity_score": SCORE_STOPS,
    "gyms_within_half_mile": (RED, ORANGE, YELLOW, GREEN),
    "distance_to_nearest_gym_miles": (GREEN, YELLOW, ORANGE, RED),
}


CAPTIONS = {
    "opportunity_score": "Opportunity Score (Green = High Opportunity)",
    "gyms_within_half_mile": "Gyms within 0.5 miles (Green = More Gyms)",
    "distance_to_nearest_gym_miles": "Distance to Nearest Gym (Red = Farther)",
}


def legend(domain: DataFrame) -> DataFrame:
    """The scale of each map metric with its caption."""
    caption = F.coalesce(*[F.when(F.col("metric") == m, text) for m, text in CAPTIONS.items()])
    return domain.select("metric", "vmin", "vmax", caption.alias("caption"))


def interpolate_color(value: Column, vmin: Column, vmax: Column, stops=SCORE_STOPS) -> Column:
    """'#rrggbb' of ``value`` on evenly spaced stops from vmin to vmax.

    The value is clamped to the domain; channels are interpolated linearly
    between the neighbouring stops and rounded half up.  A degenerate domain
    gives the first stop and a NULL value a NULL colour.
    """
    segments = len(stops) - 1
    clamped = F.when(value < vmin, vmin).when(value > vmax, vmax).otherwise(value)
    t = F.when(vmax == vmin, F.lit(0.0)).otherwise((clamped - vmin) / (vmax - vmin) * segments)
    i = F.least(F.floor(t), F.lit(segments - 1)).cast("int")
    frac = t - i
    table = F.array(*[F.array(*[F.lit(c) for c in s]) for s in stops])

    def channel(ch: int) -> Column:
        lo = F.get(F.get(table, i), ch)
        hi = F.get(F.get(table, i + 1), ch)
        return F.round(lo + (hi - lo) * frac, 0).cast("int")

    color = F.format_string("#%02x%02x%02x", channel(0), channel(1), channel(2))
    return F.when(value.isNotNull() & vmin.isNotNull() & vmax.isNotNull(), F.lower(color))


def choropleth_layer(filtered: DataFrame, domain: DataFrame, metric: str = "opportunity_score") -> DataFrame:
    """Fill colour per filtered area from ``metric`` over its domain row."""
    # The domain is one row per metric: read its two bounds once.
    row = domain.filter(F.col("metric") == metric).select("vmin", "vmax").first()
    vmin = F.lit(row["vmin"] if row else None).cast("double")
    vmax = F.lit(row["vmax"] if row else None).cast("double")
    return filtered.select(
        "census_block_group",
        F.col(metric).cast("double").alias("metric_value"),
        interpolate_color(F.col(metric).cast("double"), vmin, vmax, METRIC_STOPS[metric]).alias("fill_color"),
    )


def _number(c: str, decimals: int = 0) -> Column:
    """Comma-grouped number, halves to even; NULL prints 'nan'."""
    v = F.col(c).cast("double")
    return F.when(v.isNull(), F.lit("nan")).otherwise(F.format_number(v, decimals))


def area_features(filtered: DataFrame) -> DataFrame:
    """One feature per filtered area: GeoJSON, tooltip and ten popup lines."""
    def text(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit("nan")).otherwise(F.col(c).cast("string"))

    # format_string renders a NULL argument as truncated "null", so NULL is handled first.
    d = F.col("distance_to_nearest_gym_miles")
    miles = F.when(d.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", d))
    popup = F.array(
        F.concat(F.lit("Census Block: "), F.col("census_block_group")),
        F.concat(F.lit("Opportunity Tier: "), F.col("opportunity_tier")),
        F.concat(F.lit("Population: "), _number("total_population")),
        F.concat(F.lit("Gyms (0.5mi): "), text("gyms_within_half_mile")),
        F.concat(F.lit("Gyms (1mi): "), text("gyms_within_1_mile")),
        F.concat(F.lit("Nearest Gym: "), miles, F.lit(" miles")),
        F.concat(F.lit("Accessibility: "), F.col("accessibility_rating")),
        F.concat(F.lit("Median Income: $"), _number("median_household_income")),
        F.concat(F.lit("Working Age Pop: "), _number("pop_age_18_54")),
        F.concat(F.lit("Opportunity Score: "), _number("opportunity_score")),
    )
    return filtered.select(
        F.lit("area").alias("feature_type"),
        F.col("census_block_group").alias("feature_id"),
        F.col("geometry"),
        F.concat(F.lit("CBG: "), F.col("census_block_group"), F.lit(" | "), F.col("opportunity_tier")).alias("tooltip"),
        popup.alias("popup"),
    )


def facility_features(facilities: DataFrame) -> DataFrame:
    """One feature per facility row: GeoJSON point, name and type."""
    return facilities.select(
        F.lit("facility").alias("feature_type"),
        F.col("place_id").alias("feature_id"),
        geo.point_to_geojson("longitude", "latitude").alias("geometry"),
        F.col("display_name").alias("tooltip"),
        F.array(F.col("display_name"), F.concat(F.lit("Type: "), F.col("gym_type"))).alias("popup"),
    )


def feature_layer(filtered: DataFrame, facilities: DataFrame) -> DataFrame:
    return area_features(filtered).unionByName(facility_features(facilities))
