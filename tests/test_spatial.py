"""The grid radius join and nearest searches against brute force."""

from __future__ import annotations

import math
import random

import pytest

from sitescope.config import EARTH_RADIUS_M
from sitescope.operators import spatial


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _points(seed, n, centres):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lon, lat = centres[i % len(centres)]
        out.append((lon + rnd.uniform(-0.05, 0.05), max(-90.0, min(90.0, lat + rnd.uniform(-0.03, 0.03)))))
    return out


# Clusters in a dense city, on the antimeridian and next to the north pole.
CENTRES = [(-122.42, 37.77), (179.99, 10.0), (-179.99, 10.0), (0.0, 89.99), (45.0, -30.0)]


@pytest.fixture(scope="module")
def frames(spark):
    areas = [(f"A{i:04d}", lon, lat) for i, (lon, lat) in enumerate(_points(1, 300, CENTRES))]
    areas.append(("A_null", None, 1.0))
    facs = [(f"F{i % 350:04d}", lon, lat) for i, (lon, lat) in enumerate(_points(2, 400, CENTRES))]
    facs.append(("F_null", 3.0, None))
    a = spark.createDataFrame(areas, "census_block_group string, centroid_lon double, centroid_lat double")
    f = spark.createDataFrame(facs, "place_id string, longitude double, latitude double")
    return areas, facs, a, f


def brute_pairs(areas, facs, r):
    best = {}
    for k, alon, alat in areas:
        if alon is None or alat is None:
            continue
        for fid, flon, flat in facs:
            if flon is None or flat is None:
                continue
            d = hav(alon, alat, flon, flat)
            if d <= r:
                best[(k, fid)] = min(d, best.get((k, fid), math.inf))
    return best


@pytest.mark.parametrize("opts", [{}, {"broadcast_rows": 0}, {"broadcast_rows": 0, "task_pairs": 50}])
def test_radius_join_equals_brute_force(frames, opts):
    areas, facs, a, f = frames
    r = 2500.0
    pairs = spatial.radius_join(a, f, r, **opts)
    per_id = spatial.nearest_per_id(pairs, "census_block_group", "place_id").collect()
    got = {(x["census_block_group"], x["place_id"]): x["distance_m"] for x in per_id}
    want = brute_pairs(areas, facs, r)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-6)
    # every raw pair appears once
    assert pairs.count() == pairs.select("census_block_group", "place_id", "longitude", "latitude").count()


def test_hot_cells_are_salted(frames):
    _, _, a, f = frames
    plan = spatial.radius_join(a, f, 2500.0, broadcast_rows=0, task_pairs=50)
    salts = plan.select("_salt").distinct().count()
    assert salts > 1


def test_one_area_amid_many_facilities_uses_several_tasks(spark):
    area = spark.createDataFrame([("A", 10.0, 50.0)], "census_block_group string, centroid_lon double, centroid_lat double")
    facilities = spark.range(20_000).selectExpr("concat('F', id % 15000) place_id", "10 + id / 1e7 longitude", "50.0D latitude")
    pairs = spatial.radius_join(area, facilities, 1000.0, broadcast_rows=0, task_pairs=1000)
    shares = [r["count"] for r in pairs.groupBy(*spatial.PART).count().collect()]
    assert sum(shares) == 20_000 and len(shares) > 10 and max(shares) < 3000
    counted = spatial.radius_counts(spatial.nearest_per_id(pairs, "census_block_group", "place_id"), (50.0, 1000.0)).collect()
    near = sum(hav(10.0, 50.0, 10 + i / 1e7, 50.0) <= 50 for i in range(15_000))
    assert [tuple(r) for r in counted] == [("A", near, 15_000)]


@pytest.mark.parametrize("opts", [{}, {"comparisons": 0, "cell_comparisons": 2}])
def test_counts_equal_brute_force(frames, opts):
    areas, facs, a, f = frames
    radii = (300.0, 2500.0, 5000.0)
    want = {}
    for (key, _), d in brute_pairs(areas, facs, radii[-1]).items():
        row = want.setdefault(key, [0, 0, 0])
        for i, r in enumerate(radii):
            row[i] += d <= r
    assert {r[0]: list(r[1:]) for r in spatial.counts_within(a, f, radii, **opts).collect()} == want


def test_counts_build_no_pairs_for_ids_in_several_places(frames, monkeypatch):
    areas, facs, a, f = frames
    assert len({x[0] for x in facs}) < len(facs)
    monkeypatch.setattr(spatial, "radius_join", None)
    want = {}
    for key, _ in brute_pairs(areas, facs, 2500.0):
        want[key] = want.get(key, 0) + 1
    # Cubes are cut into several tasks, which share an area's facilities.
    assert dict(map(tuple, spatial.counts_within(a, f, (2500.0,), task_points=20).collect())) == want


@pytest.mark.parametrize("opts", [{}, {"comparisons": 0, "cell_comparisons": 2}, {"task_points": 20}])
def test_totals_equal_brute_force(spark, frames, monkeypatch, opts):
    areas, facs, a, f = frames
    monkeypatch.setattr(spatial, "radius_join", None)
    number = "xxhash64({0}) % 1000"
    value = {r[0]: r[1] for df, key in ((a, "census_block_group"), (f, "place_id")) for r in df.selectExpr(key, number.format(key)).collect()}
    a, f = a.selectExpr("*", number.format("census_block_group") + " people"), f.selectExpr("*", number.format("place_id") + " mask", number.format("place_id") + " / 7 hours")
    by_area, by_id = {}, {}
    for area, place in brute_pairs(areas, facs, 2500.0):
        n, hours, mask = by_area.get(area, (0, 0.0, 0))
        by_area[area] = n + 1, hours + value[place] / 7, mask | value[place]
        n, people = by_id.get(place, (0, 0))
        by_id[place] = n + 1, people + value[area]
    found = spatial.totals_within(a, f, 2500.0, "census_block_group", ["hours"], ["mask"], **opts).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {k: (v[0], pytest.approx(v[1]), v[2]) for k, v in by_area.items()}
    assert {r[0]: tuple(r)[1:] for r in spatial.totals_within(a, f, 2500.0, "place_id", ["people"], **opts).collect()} == by_id


def test_crowded_places_are_counted_without_their_pairs(spark):
    areas = spark.range(30_000).selectExpr("concat('A', id) census_block_group", "10 + id / 1e7 centroid_lon", "50.0D centroid_lat")
    facilities = spark.range(30_000).selectExpr("concat('F', id) place_id", "10 + id / 1e7 longitude", "50.0D latitude")
    # 900 million pairs lie within the radius, but no distance has to be taken.
    counts = spatial.counts_within(areas, facilities, (1000.0,))
    assert counts.count() == 30_000 and [tuple(r) for r in counts.select("within_0").distinct().collect()] == [(30_000,)]


def test_nearest_without_cap(frames):
    areas, facs, a, f = frames
    got = {
        r["census_block_group"]: (r["place_id"], r["distance_m"])
        for r in spatial.nearest_facility(a, f).collect()
    }
    for k, alon, alat in areas:
        if alon is None:
            assert k not in got
            continue
        cands = sorted((hav(alon, alat, fl, fa), fid) for fid, fl, fa in facs if fl is not None and fa is not None)
        assert got[k][0] == cands[0][1]
        assert got[k][1] == pytest.approx(cands[0][0], abs=1e-6)


def test_k_nearest_distinct_ids(frames):
    areas, facs, a, f = frames
    k = 4
    rows = spatial.k_nearest(a, f, k).collect()
    got = {}
    for r in rows:
        got.setdefault(r["census_block_group"], []).append((r["rank"], r["place_id"], r["distance_m"]))
    for key, alon, alat in areas[::7]:
        if alon is None:
            continue
        per = {}
        for fid, fl, fa in facs:
            if fl is None or fa is None:
                continue
            per[fid] = min(per.get(fid, math.inf), hav(alon, alat, fl, fa))
        want = sorted((d, fid) for fid, d in per.items())[:k]
        mine = sorted(got[key])
        assert [m[1] for m in mine] == [w[1] for w in want]
        assert [m[0] for m in mine] == list(range(1, k + 1))


def test_remote_area_meets_few_facilities(spark, frames):
    _, facs, _, f = frames
    far = spark.createDataFrame([("far", -60.0, -75.0)], "census_block_group string, centroid_lon double, centroid_lat double")
    pairs = spatial._near_pairs(
        far, f, 1, area_key="census_block_group", fac_key="place_id", payload=(),
        area_lon="centroid_lon", area_lat="centroid_lat", fac_lon="longitude", fac_lat="latitude",
    )
    assert 1 <= pairs.count() <= len(facs) // 20


def moved_rows(plan):
    """Rows that the exchanges of a finished plan wrote."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "BroadcastQueryStage": "plan", "ResultQueryStage": "plan"}
    name = plan.nodeName()
    children = [getattr(plan, inner[name])()] if name in inner else [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(map(moved_rows, children))


def test_areas_of_a_dense_city_meet_few_cubes(spark):
    # Made up: 4,000 areas among 6,400 facilities, one every 100 m.
    areas = spark.range(4000).selectExpr("concat('A', id) census_block_group", "10 + (id % 63) / 1000 centroid_lon", "45 + floor(id / 63) / 1000 centroid_lat")
    facilities = spark.range(6400).selectExpr("concat('F', id) place_id", "10 + (id % 80) / 790 longitude", "45 + floor(id / 80) / 1110 latitude")
    pairs = spatial._near_pairs(
        areas, facilities, 1, area_key="census_block_group", fac_key="place_id", payload=(),
        area_lon="centroid_lon", area_lat="centroid_lat", fac_lon="longitude", fac_lat="latitude",
    )
    assert len({r[0] for r in pairs.collect()}) == 4000
    assert moved_rows(pairs._jdf.queryExecution().executedPlan()) < 150 * 4000


@pytest.mark.parametrize("k", [1, 3])
def test_areas_amid_crowded_facilities_meet_few(spark, k):
    # Made up: 2,500 facilities within 50 m, and as many more in one building among them.
    spots = [(10 + (i % 50) / 79_000 + i * i % 997 / 1e9, 45 + i // 50 / 111_000) for i in range(2500)] + [(10.0003, 45.0002)] * 2500
    facs = [(f"F{i * 7919 % 5000:04d}", *spot) for i, spot in enumerate(spots)]
    areas = [(f"A{i}", 10 + i / 1e5, 45 + i % 7 / 1e4) for i in range(60)]
    a = spark.createDataFrame(areas, "census_block_group string, centroid_lon double, centroid_lat double")
    f = spark.createDataFrame(facs, "place_id string, longitude double, latitude double")
    names = dict(area_key="census_block_group", fac_key="place_id", area_lon="centroid_lon", area_lat="centroid_lat", fac_lon="longitude", fac_lat="latitude")
    assert spatial._near_pairs(a, f, k, payload=(), **names).count() < 300 * len(areas)
    found = spatial.nearest_facility(a, f) if k == 1 else spatial.k_nearest(a, f, k)
    got = sorted((r["census_block_group"], round(r["distance_m"], 6), r["place_id"]) for r in found.collect())
    want = [(key, *d) for key, lon, lat in areas for d in sorted((round(hav(lon, lat, x, y), 6), name) for name, x, y in facs)[:k]]
    assert got == sorted(want)


def test_no_facilities(spark, frames):
    _, _, a, f = frames
    empty = f.limit(0)
    assert spatial.nearest_facility(a, empty).count() == 0
    assert spatial.radius_join(a, empty, 1000.0).count() == 0


def test_plan_has_no_cartesian_or_python(frames):
    _, _, a, f = frames
    for opts in ({}, {"broadcast_rows": 0}):
        plan = spatial.radius_join(a, f, 1000.0, **opts)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
