"""Opening hours, shared capacity, overlap, and the reviews of weights and exclusions. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans import review, service
from sitescope.plans.context import Run
from sitescope.sources.schemas import PLACE_SERVICE

KEY = "census_block_group"


def minutes(hours):
    """The minutes of the week that the intervals cover, one by one."""
    out = set()
    for h in hours:
        if h is None or None in h or not (1 <= h[0] <= 7 and 0 <= h[1] <= 1439 and 0 <= h[2] <= 1440):
            continue
        length = h[2] - h[1] if h[2] > h[1] else h[2] - h[1] + 1440
        out |= {((h[0] - 1) * 1440 + h[1] + m) % 10080 for m in range(length)}
    return out


@pytest.fixture(scope="module")
def places():
    rnd = random.Random(5)
    rows = [("p0", 10, None), ("p1", None, [(1, 0, 1440)]), ("p2", -1, []), ("p3", 3, [(7, 1300, 100), (7, 1300, 100), None, (8, 0, 60)])]
    rows += [("p4", 2, [(1, 480, 480), (2, 480, None)]), ("p5", 4, [(1, 0, 30), (1, 30, 60)])]
    for i in range(6, 30):
        hours = [(rnd.randint(1, 7), rnd.randrange(1440), rnd.randrange(1441)) for _ in range(rnd.randint(0, 6))]
        rows.append((f"p{i}", rnd.randint(0, 50), hours))
    return rows


@pytest.fixture(scope="module")
def world(spark, places):
    rnd = random.Random(6)
    areas = [(f"a{i}", rnd.randint(1, 900)) for i in range(12)]
    reach = [(f"a{i}", f"p{p}") for i in range(10) for p in rnd.sample(range(28), rnd.randint(0, 6))] + [("a11", "unlisted")]
    frames = (
        spark.createDataFrame(areas, f"{KEY} string, total_population bigint"),
        spark.createDataFrame(reach, f"{KEY} string, place_id string"),
        spark.createDataFrame(places, PLACE_SERVICE),
        spark.createDataFrame([(p[0],) for p in places] + [("unlisted",), ("p1",)], "place_id string"),
    )
    return dict(areas), reach, frames


def test_supply_counts_each_minute_once(places, world):
    got = {r.place_id: (r.open_minutes, r.supply_hours) for r in service.facility_supply(world[2][2]).collect()}
    for place, capacity, hours in places:
        n = None if hours is None else len(minutes(hours))
        known = n is not None and capacity is not None and capacity >= 0
        assert got[place] == (n, pytest.approx(capacity * n / 60) if known else None)


def test_capacity_is_shared_in_full(world):
    people, reach, (areas, met, details, _) = world
    supply = {r.place_id: r.supply_hours for r in service.facility_supply(details).collect()}
    rows = {r[KEY]: r for r in service.capacity_coverage(areas, met, service.facility_supply(details)).collect()}
    assert set(rows) == set(people)
    for area in people:
        mine = [p for a, p in reach if a == area]
        each = [supply[p] / sum(people[a] for a, q in reach if q == p) for p in mine if supply.get(p) is not None]
        assert (rows[area].facilities, rows[area].unknown_facilities) == (len(mine), len(mine) - len(each))
        assert rows[area].hours_per_resident == pytest.approx(sum(each))


def test_hourly_coverage(places, world):
    people, reach, frames = world
    rows = service.hourly_coverage(*frames).orderBy("hour_of_week").collect()
    covered = {p: minutes(h or []) for p, _, h in places}
    assert [r.hour_of_week for r in rows] == list(range(168))
    for r in rows:
        now = {p for p, m in covered.items() if all(r.hour_of_week * 60 + i in m for i in range(60))}
        areas = {a for a, p in reach if p in now}
        residents = sum(people[a] for a in areas)
        assert (r.open_facilities, r.covered_areas, r.covered_population) == (len(now), len(areas), residents)
        assert r.covered_share == pytest.approx(residents / sum(people.values()))


def test_catchment_overlap(places, world):
    people, reach, (areas, met, _, facilities) = world
    rows = {r.place_id: r for r in service.catchment_overlap(areas, met, facilities).collect()}
    ids = [p[0] for p in places] + ["unlisted"]
    rivals = {a: sum(b == a for b, _ in reach) - 1 for a in people}
    overlap = {p: sum(people[a] * rivals[a] for a, q in reach if q == p) for p in ids}
    assert set(rows) == set(ids)
    for p in ids:
        own = [a for a, q in reach if q == p]
        total = sum(people[a] for a in own)
        assert rows[p].catchment_population == total and rows[p].overlap_population == overlap[p]
        assert rows[p].sole_population == sum(people[a] for a in own if rivals[a] == 0)
        assert rows[p].mean_rivals == (pytest.approx(overlap[p] / total) if total else None)
        assert rows[p].overlap_rank == 1 + sum(v > overlap[p] for v in overlap.values())


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows.collect())


def test_exclusion_review(spark):
    exclusions = spark.createDataFrame([("wet", "bay"), ("wet", "bay"), ("dry", None), ("gone ", "typo")], f"{KEY} string, reason string")
    areas = spark.createDataFrame([("wet",), ("dry",), ("lake",), ("lake",), ("half",)], f"{KEY} string")
    sizes = [("wet", 1, 9), ("dry", 0, 0), ("lake", 0, 5), ("half", 5, 5), ("unmapped", 0, 5)]
    measures = spark.createDataFrame(sizes, f"{KEY} string, amount_land bigint, amount_water bigint")
    rows = review.exclusion_review(exclusions, areas, measures, areas.where(f"{KEY} = 'lake'")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("dry", "unconfirmed", None, False, None), ("gone ", "unknown_area", None, False, "typo"),
        ("lake", "unlisted", 1.0, True, None), ("wet", "confirmed", 0.9, False, "bay"),
    ]


def test_tier_robustness_holds_the_marts_own_weights(spark, sf0001):
    mart = Run.of(spark, sf0001).multi_region_mart
    rows = review.tier_robustness(mart).join(mart.select(KEY, "demand_score"), KEY)
    assert rows.count() == mart.count()
    assert rows.where("same_tier_settings < 1 or demand_score < min_demand or demand_score > max_demand").isEmpty()
    assert rows.where("opportunity_tier = 'High Opportunity' and same_tier_settings != high_opportunity_settings").isEmpty()


def test_clusters_can_serve_their_members(spark, sf001):
    rows = jobs.demand_clusters(spark, sf001)
    mart = Run.of(spark, sf001).multi_region_mart
    assert rows.count() == mart.where("is_underserved and geography is not null").count() > 0
    assert rows.where("distance_meters > 1609").isEmpty()


def test_schema_report_repeats(spark, sf0001):
    reports = [sorted(tuple(r) for r in jobs.schema_sync(spark, sf0001).collect()) for _ in range(2)]
    assert reports[0] == reports[1]
    assert {(r[0], r[1]) for r in reports[0]} == {
        ("employed_population", "removed"), ("estimate_status", "added"), ("households", "added"),
        ("median_age", "added"), ("median_household_income", "retyped"),
    }


def test_map_layers_colour_every_metric(spark, sf001):
    rows = jobs.map_metric_layers(spark, sf001)
    score = rows.where("metric = 'opportunity_score'").drop("metric")
    assert score.exceptAll(jobs.choropleth_layer(spark, sf001)).isEmpty()
    best = rows.groupBy("metric").agg(F.max_by("fill_color", "metric_value").alias("color"))
    assert {r.metric: r.color for r in best.collect()} == {
        "opportunity_score": "#008000", "gyms_within_half_mile": "#008000", "distance_to_nearest_gym_miles": "#ff0000",
    }
