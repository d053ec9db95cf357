"""The mart against an independent brute force in plain Python, plus rule cases."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from sitescope import jobs
from sitescope.config import EARTH_RADIUS_M
from sitescope.functions import scoring
from sitescope.plans import sql


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def py_centroid(parts):
    """Shoelace centroid with coordinates shifted to the first vertex (no cancellation)."""
    x0, y0 = parts[0][0][0]
    parts = [[[[x - x0, y - y0] for x, y in ring] for ring in part] for part in parts]
    w = mx = my = 0.0
    for part in parts:
        for j, ring in enumerate(part):
            a2 = cx = cy = 0.0
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                c = x1 * y2 - x2 * y1
                a2 += c
                cx += (x1 + x2) * c
                cy += (y1 + y2) * c
            if a2 == 0:
                continue
            s = 1.0 if j == 0 else -1.0
            area = abs(a2) / 2
            w += s * area
            mx += s * area * cx / (3 * a2)
            my += s * area * cy / (3 * a2)
    return x0 + mx / w, y0 + my / w


def test_mart_matches_brute_force(spark, sf001):
    mart = {r["census_block_group"]: r for r in jobs.accessibility_mart(spark, sf001).collect()}
    con = duckdb.connect()
    areas = con.execute(
        f"SELECT DISTINCT census_block_group, geometry FROM read_parquet('{os.path.join(sf001, 'block_groups.parquet')}') "
        "WHERE state = 'CA' AND county = 'San Francisco County'"
    ).fetchall()
    con.execute(f"CREATE VIEW places AS SELECT * FROM read_parquet('{os.path.join(sf001, 'places.parquet')}')")
    facs = con.execute(f"SELECT place_id, longitude, latitude, display_name FROM ({sql.load('fitness_facilities')})").fetchall()
    assert facs
    checked = 0
    for key, text in areas:
        if key not in mart:
            continue
        row = mart[key]
        if row["geography"] is None:
            assert row["gyms_within_1_mile"] == 0 and row["distance_to_nearest_gym_meters"] is None
            continue
        g = json.loads(text)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        lon, lat = py_centroid(parts)
        per_id = {}
        for fid, flon, flat, _ in facs:
            per_id[fid] = min(per_id.get(fid, math.inf), hav(lon, lat, flon, flat))
        assert row["gyms_within_1_mile"] == sum(d <= 1609 for d in per_id.values())
        assert row["gyms_within_half_mile"] == sum(d <= 804 for d in per_id.values())
        nearest = min(per_id.values())
        assert row["distance_to_nearest_gym_meters"] == pytest.approx(nearest, abs=1e-6)
        assert row["nearest_gym"]["distance_meters"] == pytest.approx(nearest, abs=1e-6)
        checked += 1
    assert checked > 50


def test_mart_contract_columns(spark, sf001):
    mart = jobs.accessibility_mart(spark, sf001)
    assert [f.name for f in mart.schema.fields][:5] == [
        "census_block_group", "state", "county", "geography", "geometry_json"
    ]
    assert len(mart.columns) == 21
    assert mart.count() == mart.select("census_block_group").distinct().count()


@pytest.mark.parametrize(
    "cohort,income,employed,demand,high",
    [(600, 100000, 600, 450.0, True), (500, 100000, 600, None, False), (600, 75000, 600, None, False),
     (600, 100000, 300, None, False), (None, 100000, 600, None, False)],
)
def test_demand_rules(spark, cohort, income, employed, demand, high):
    df = spark.createDataFrame([(cohort, income, employed)], "c bigint, i bigint, e bigint")
    r = df.select(scoring.demand_score("c", "i", "e").alias("d"), scoring.is_high_demand("c", "i", "e").alias("h")).first()
    if demand is not None:
        assert r["d"] == demand
    assert r["h"] is high


def test_verdict_rules(spark):
    rows = [(450.0, True, 0, 5), (450.0, True, 1, 1), (450.0, True, 1, 2), (600.0, False, 8, 9),
            (600.0, False, 9, 9), (600.0, False, 14, 14), (600.0, False, 15, 15), (450.0, True, 2, 2), (450.0, True, 3, 3)]
    df = spark.createDataFrame(rows, "d double, h boolean, i int, o int")
    out = df.select(
        scoring.opportunity_score("d", "h", "i", "o").alias("s"),
        scoring.opportunity_tier("d", "i").alias("t"),
        scoring.accessibility_rating("i", "o").alias("r"),
        scoring.is_underserved("h", "i", "o").alias("u"),
    ).collect()
    assert [r["s"] for r in out[:3]] == [900.0, 675.0, 450.0]
    assert [r["t"] for r in out[3:7]] == ["Medium Opportunity", "Low Priority", "Low Priority", "Saturated"]
    assert out[7]["t"] == "High Opportunity" and out[8]["t"] == "Medium Opportunity"
    assert [r["r"] for r in out[:3]] == ["Fair", "Good", "Good"]
    assert out[0]["u"] is False and out[1]["u"] is False


def test_facility_rules(spark):
    rows = [("gym", None, "CLOSED"), ("gym", None, None), ("gym", None, "permanently_closed"),
            (None, "gymnastics_center", "open"), ("Fitness_Studio", None, "open"), (" gym", None, "open"),
            ("restaurant", "cafe", "open")]
    df = spark.createDataFrame(rows, "b string, p string, s string")
    out = df.select(
        (scoring.is_category("b", "p") & scoring.is_open("s")).alias("keep"), scoring.facility_type("b").alias("t")
    ).collect()
    assert [r["keep"] for r in out] == [False, True, True, True, True, False, False]
    assert out[4]["t"] == "Boutique Fitness" and out[3]["t"] == "Other Fitness"
