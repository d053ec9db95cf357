"""Map-layer text: popup numbers and facility features."""

from __future__ import annotations

import json

from sitescope.plans import layers

COLS = ("census_block_group string, opportunity_tier string, total_population bigint, gyms_within_half_mile bigint, "
        "gyms_within_1_mile bigint, distance_to_nearest_gym_miles double, accessibility_rating string, "
        "median_household_income bigint, pop_age_18_54 bigint, opportunity_score double, geometry string")


def py_number(v):
    return "nan" if v is None else f"{v:,.0f}"


def test_popup_numbers_follow_python_formatting(spark):
    rows = [
        ("a", "High Opportunity", 1234567, 2, 5, 0.5, "Good", -666666666, 2500, 2.5, None),
        ("b", "Low Priority", 999, 0, 0, None, "Very Poor", None, 0, 1234567.5, None),
        ("c", "Saturated", 1000, 20, 40, 1.25, "Excellent", 250001, 3500, 3.5, None),
    ]
    out = {r["feature_id"]: r for r in layers.area_features(spark.createDataFrame(rows, COLS)).collect()}
    for key, tier, pop, inner, outer, miles, rating, income, cohort, score, _ in rows:
        popup = out[key]["popup"]
        assert popup[0] == f"Census Block: {key}"
        assert popup[2] == f"Population: {py_number(pop)}"
        assert popup[3] == f"Gyms (0.5mi): {inner}"
        assert popup[5] == ("Nearest Gym: nan miles" if miles is None else f"Nearest Gym: {miles:.2f} miles")
        assert popup[7] == f"Median Income: ${py_number(income)}"
        assert popup[8] == f"Working Age Pop: {py_number(cohort)}"
        assert popup[9] == f"Opportunity Score: {py_number(score)}"
        assert out[key]["tooltip"] == f"CBG: {key} | {tier}"


def test_facility_points_as_geojson(spark):
    df = spark.createDataFrame([("P1", "Gym A", "Traditional Gym", -122.4, 37.7)],
                               "place_id string, display_name string, gym_type string, longitude double, latitude double")
    r = layers.facility_features(df).first()
    assert json.loads(r["geometry"]) == {"type": "Point", "coordinates": [-122.4, 37.7]}
    assert r["popup"] == ["Gym A", "Type: Traditional Gym"]
