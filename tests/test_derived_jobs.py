"""Jobs derived from the mart and its models, against plain recomputations."""

from __future__ import annotations

import math

from sitescope import jobs
from sitescope.plans.context import Run
from sitescope.sources import store

KEY = "census_block_group"


def metres(lon, lat, lon2, lat2):
    x, y, u, v = map(math.radians, (lon, lat, lon2, lat2))
    return 2 * 6_371_008.8 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))


def test_facility_points_and_distance_matrix(spark, sf0001):
    points = jobs.facility_points(spark, sf0001).collect()
    facilities = jobs.fitness_facilities(spark, sf0001).collect()
    assert sorted(map(tuple, points), key=str) == sorted(((f.place_id, f.display_name, f.gym_type, f.longitude, f.latitude) for f in facilities), key=str)
    centres = {r[KEY]: (r.centroid_lon, r.centroid_lat) for r in jobs.area_centroids(spark, sf0001).collect()}
    areas = [r[KEY] for r in jobs.area_demand(spark, sf0001).where("geography is not null").collect()]
    wanted = {}
    for a in areas:
        for p in points:
            d = metres(*centres[a], p.longitude, p.latitude)
            wanted[a, p.place_id] = min(d, wanted.get((a, p.place_id), math.inf))
    found = {(r[KEY], r.place_id): r.distance_meters for r in jobs.distance_matrix(spark, sf0001).collect()}
    assert found.keys() == wanted.keys() and all(abs(found[k] - wanted[k]) < 1e-3 for k in wanted)


def test_refreshed_mart_and_its_changes(spark, sf001):
    before = {r[KEY]: r for r in jobs.accessibility_mart(spark, sf001).collect()}
    after = {r[KEY]: r for r in jobs.refreshed_mart(spark, sf001).collect()}
    latest = {r[KEY]: r for r in jobs.latest_demographics(spark, sf001).collect()}
    measures = ("total_population", "pop_age_18_54", "median_household_income", "employed_population")
    for key, row in after.items():
        source = latest.get(key) or before[key]
        assert [row[m] for m in measures] == [source[m] for m in measures]
        cohort, income, employed = (row[m] or 0 for m in measures[1:])
        assert math.isclose(row.demand_score, 0.4 * cohort + 0.3 * income / 1000 + 0.3 * employed)
        if key in before:
            assert row.nearest_gym == before[key].nearest_gym
    assert {k for k in before if k not in latest} <= after.keys()
    verdict = lambda rows, key: (rows[key].opportunity_tier, rows[key].is_underserved) if key in rows else None
    changed = {k for k in before.keys() | after.keys() if verdict(before, k) != verdict(after, k)}
    found = {r[KEY]: r for r in jobs.tier_changes(spark, sf001).collect()}
    assert found.keys() == changed and changed
    assert all((r.tier_before, r.underserved_before) == (verdict(before, k) or (None, None)) for k, r in found.items())
    assert all((r.tier_after, r.underserved_after) == (verdict(after, k) or (None, None)) for k, r in found.items())


def test_approximate_colour_scale_is_near_the_exact_one(spark, sf001):
    exact, near = ({r.metric: (r.vmin, r.vmax) for r in job(spark, sf001).collect()} for job in (jobs.metric_domain, jobs.metric_domain_approx))
    scores = sorted(r[0] for r in jobs.explore_filter(spark, sf001).select("opportunity_score").collect())
    for wanted, found in zip(exact.pop("opportunity_score"), near.pop("opportunity_score"), strict=True):
        assert found in scores and sum(min(wanted, found) < s < max(wanted, found) for s in scores) <= 1
    assert near == exact


def test_category_model_knows_fitness_places_by_name(spark, sf001):
    found = jobs.facility_category_model(spark, sf001)
    places = spark.read.parquet(f"{sf001}/places.parquet")
    assert found.count() == places.where("basic_category is null and categories is null").count()
    assert found.where("fitness_probability not between 0 and 1 or is_fitness != (fitness_probability >= 0.5)").isEmpty()
    metrics = store.read_table(spark, Run.of(spark, sf001).root, "facility_category_metrics").first()
    assert metrics["holdout_rows"] > 100 and metrics["accuracy"] > 0.9
