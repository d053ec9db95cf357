"""GeoJSON parsing, centroids and distances on hand-computed cases."""

from __future__ import annotations

import json

import pytest

from sitescope.functions import geo


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r["i"]: r for r in geo.parse_geojson(df, "t").collect()}


SQUARE = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]


def test_reasons(spark):
    cases = {
        0: (json.dumps({"type": "Polygon", "coordinates": [SQUARE]}), None),
        1: (None, "missing"),
        2: ("   ", "missing"),
        3: ("{x", "bad_json"),
        4: ('{"type":"Polygon","coordinates":[[[0,0],[1,0]', "bad_json"),
        5: ("[1, 2]", "bad_json"),
        6: ('{"type":"GeometryCollection","geometries":[]}', "bad_type"),
        7: (json.dumps({"type": "Polygon", "coordinates": SQUARE}), "bad_type"),
        8: (json.dumps({"type": "Polygon", "coordinates": [[SQUARE]]}), "bad_type"),
        9: (json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}), "bad_ring"),
        10: (json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]}), "bad_ring"),
        11: (json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0, 5], [1, 1], [0, 0]]]}), "bad_position"),
        12: (json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, "a"], [1, 1], [0, 0]]]}), "bad_position"),
        13: (json.dumps({"type": "Polygon", "coordinates": [[[37.7, -122.4], [37.8, -122.4], [37.8, -122.3], [37.7, -122.4]]]}), "bad_position"),
        14: (json.dumps({"type": "MultiPolygon", "coordinates": [[SQUARE], [[[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]]]]}), None),
        15: (json.dumps({"coordinates": [SQUARE]}), "bad_type"),
        16: (json.dumps({"type": "Polygon", "coordinates": [[[0.0, 0.0], [1, 0], [1, 1], [0, 0]]]}), None),
    }
    got = _parse(spark, [t for t, _ in cases.values()])
    for i, (_, reason) in cases.items():
        assert got[i]["reason"] == reason, (i, got[i]["reason"])
        assert (got[i]["geography"] is None) == (reason is not None)
    assert got[0]["vertex_count"] == 5
    assert got[14]["vertex_count"] == 10
    assert got[0]["geography"] == [[[[float(x), float(y)] for x, y in SQUARE]]]


def _centroid(spark, geography):
    df = spark.createDataFrame([(geography,)], "g array<array<array<array<double>>>>")
    return geo.with_centroid(df, "g").first()


def test_centroid_with_hole_either_winding(spark):
    outer = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    for o, h in [(outer, hole), (outer[::-1], hole), (outer, hole[::-1])]:
        r = _centroid(spark, [[[list(map(float, p)) for p in o], [list(map(float, p)) for p in h]]])
        assert r["centroid_lon"] == pytest.approx(2.0 + 1 / 30, abs=1e-9)
        assert r["centroid_lat"] == pytest.approx(2.0 + 1 / 30, abs=1e-9)
        assert r["area_sq_deg"] == pytest.approx(15.0)


def test_centroid_two_parts_and_degenerate(spark):
    a = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    b = [[2.0, 0.0], [4.0, 0.0], [4.0, 2.0], [2.0, 2.0], [2.0, 0.0]]
    r = _centroid(spark, [[a], [b]])
    assert (r["centroid_lon"], r["centroid_lat"]) == (pytest.approx(2.5), pytest.approx(0.9))
    line = [[0.0, 0.0], [2.0, 0.0], [4.0, 0.0], [0.0, 0.0]]
    r = _centroid(spark, [[line]])
    assert r["area_sq_deg"] == 0
    assert (r["centroid_lon"], r["centroid_lat"]) == (pytest.approx(2.0), pytest.approx(0.0))


def test_haversine_cases(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 0.00723), (0.0, 0.0, 0.0, 0.007235), (None, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    d = [r[0] for r in df.select(geo.haversine_m("a", "b", "c", "d")).collect()]
    assert d[0] == pytest.approx(111195.080, abs=1e-3)
    assert d[1] <= 804 < d[2]
    assert d[3] is None


def test_geojson_round_trip(spark):
    poly = [[[[0.5, 1.25], [2.0, 1.0], [2.0, 3.0], [0.5, 1.25]]]]
    multi = poly + [[[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]]
    df = spark.createDataFrame([(poly,), (multi,), (None,)], "g array<array<array<array<double>>>>")
    texts = [r[0] for r in df.select(geo.geography_to_geojson("g")).collect()]
    assert json.loads(texts[0]) == {"type": "Polygon", "coordinates": poly[0]}
    assert json.loads(texts[1]) == {"type": "MultiPolygon", "coordinates": multi}
    assert texts[2] is None
    back = geo.parse_geojson(spark.createDataFrame([(texts[0],), (texts[1],)], "t string"), "t")
    assert [r["geography"] for r in back.collect()] == [poly, multi]
