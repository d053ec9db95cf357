"""Points in boundaries, the mix of places and expected facilities. Shapes are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.functions import scoring
from sitescope.operators.containment import counts_in_areas, points_in_areas
from sitescope.plans import surroundings
from sitescope.plans.context import Run
from sitescope.sources.schemas import PLACES

KEY = "census_block_group"


def on_or_in(ring, x, y):
    """(on the ring, inside by the even-odd rule), in exact fractions."""
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
        if (bx - ax) * (y - ay) == (x - ax) * (by - ay) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True, False
        if (ay > y) != (by > y) and x < ax + Fraction(bx - ax) * Fraction(y - ay) / Fraction(by - ay):
            inside = not inside
    return False, inside


def contains(parts, x, y):
    for part in parts:
        found = [on_or_in(ring, x, y) for ring in part]
        if any(on for on, _ in found) or (found[0][1] and not any(within for _, within in found[1:])):
            return True
    return False


def ring(rnd, x, y, size):
    corners = [[x + rnd.randint(0, size), y + rnd.randint(0, size)] for _ in range(rnd.randint(3, 7))]
    return corners + corners[:1]


def test_points_equal_exact_arithmetic(spark):
    rnd = random.Random(3)
    areas = [("square", [[[[0, 0], [8, 0], [8, 8], [0, 8], [0, 0]], [[2, 2], [2, 6], [6, 6], [6, 2], [2, 2]]]]), ("none", None)]
    areas += [(f"a{i}", [[ring(rnd, rnd.randint(-20, 10), rnd.randint(-20, 10), rnd.choice([3, 9, 40])) for _ in range(rnd.randint(1, 3))] for _ in range(rnd.randint(1, 2))]) for i in range(40)]
    points = [(i, rnd.randint(-60, 80) / 4, rnd.randint(-60, 80) / 4) for i in range(700)] + [(700, None, 1.0), (701, float("nan"), 1.0)]
    shapes = [(k, [[[[float(v) for v in p] for p in r] for r in part] for part in g] if g else None) for k, g in areas]
    found = points_in_areas(
        spark.createDataFrame(points, "id long, lon double, lat double"), spark.createDataFrame(shapes, f"{KEY} string, geography array<array<array<array<double>>>>"), KEY
    )
    expected = [(k, i) for k, g in areas if g for i, x, y in points[:700] if contains(g, Fraction(x), Fraction(y))]
    assert len(expected) > 900
    assert sorted((r[KEY], r.id) for r in found.collect()) == sorted(expected)


def test_no_areas_hold_no_points(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "id long, lon double, lat double")
    assert points_in_areas(points, spark.createDataFrame([], f"{KEY} string, geography array<array<array<array<double>>>>"), KEY).isEmpty()


def test_crowded_areas_are_counted_without_pairs(spark):
    """300 areas in one place with 20,000 points: six million pairs, of which no row may be made."""
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    areas = spark.createDataFrame([(f"a{i}", square) for i in range(300)], f"{KEY} string, geography array<array<array<array<double>>>>")
    points = spark.range(20_000).selectExpr("id % 200 / 100D lon", "0.5D lat", "if(id % 2 = 0, 'gym', null) kind")
    counts = counts_in_areas(points, areas, KEY, "kind", "n")
    found = {(r[KEY], r.kind): r.n for r in counts.collect()}
    assert found == {(f"a{i}", kind): n for i in range(300) for kind, n in (("gym", 5100), (None, 5000))}


def test_mix_counts_each_open_place_once_per_category(spark):
    inside, outside = (0.5, 0.5), (5.0, 5.0)
    rows = [("p1", inside, "Gym", None), ("p1", inside, "gym", "open"), ("p1", outside, "gym", None), ("p2", inside, None, "CLOSED"), ("p3", inside, None, "closed "), ("p4", inside, " gym", None), ("p5", None, "gym", None)]
    places = spark.createDataFrame([(i, at, None, None, category, None, None, None, status, None, None) for i, at, category, status in rows * 2], PLACES)
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    areas = spark.createDataFrame([("a", square), ("b", square), ("c", None)], f"{KEY} string, geography array<array<array<array<double>>>>")
    mix = surroundings.area_place_mix(areas, places, spark.createDataFrame([("a", 500), ("c", 1)], f"{KEY} string, total_population long"))
    expected = {(k, c): (1, n, r) for k, n, r in (("a", 500, 2.0), ("b", None, None)) for c in ("gym", None, " gym")}
    assert {(r[KEY], r.basic_category): tuple(r)[2:] for r in mix.collect()} == expected


def test_mix_equals_a_loop_over_the_tables(spark, sf0001):
    run = Run.of(spark, sf0001)
    shapes = run.parsed_boundaries.where("geography is not null").select(KEY, "geography").collect()
    places = run.src.places(["id", "geometry", "basic_category", "operating_status"]).where(scoring.is_open("operating_status")).where("geometry.lon is not null and geometry.lat is not null").collect()
    expected = {}
    for area, parts in shapes:
        xs, ys = ([p[i] for part in parts for r in part for p in r] for i in (0, 1))
        for p in places:
            x, y = p.geometry
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys) and contains([[[(Fraction(a), Fraction(b)) for a, b in r] for r in part] for part in parts], Fraction(x), Fraction(y)):
                expected.setdefault((area, p.basic_category and p.basic_category.lower()), set()).add(p.id)
    assert expected
    assert {(r[KEY], r.basic_category): r.places for r in jobs.area_place_mix(spark, sf0001).collect()} == {k: len(v) for k, v in expected.items()}


def test_expected_facilities_come_from_other_areas(spark, sf001):
    run = Run.of(spark, sf001)
    mart, others = run.multi_region_mart, surroundings.other_places(run.all_places, run.all_facilities)
    rows = {r[KEY]: r for r in surroundings.expected_facilities(mart, run.all_centroids, others).collect()}
    assert len(rows) == mart.where("geography is not null").count()
    assert all(r.expected_facilities >= 0 and r.shortfall == r.expected_facilities - r.facilities for r in rows.values())
    mean = sum(r.facilities for r in rows.values()) / len(rows)
    assert sum(r.shortfall**2 for r in rows.values()) <= 0.8 * sum((r.facilities - mean) ** 2 for r in rows.values())
    some = min(rows)
    changed = mart.withColumn("gyms_within_1_mile", F.when(F.col(KEY) == some, 10_000).otherwise(F.col("gyms_within_1_mile")))
    again = surroundings.expected_facilities(changed, run.all_centroids, others).where(F.col(KEY) == some).first()
    assert again.facilities == 10_000 and abs(again.expected_facilities - rows[some].expected_facilities) < 1e-9
