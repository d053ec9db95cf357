"""The coverage stream against counts over each place's newest rows. All places are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from sitescope.sources.schemas import PLACES
from sitescope.streaming import keyed_log
from sitescope.streaming.coverage import CoverageStream

AREAS = [(f"{i:012d}", -122.4 + i % 6 * 0.012, 37.7 + i // 6 * 0.01) for i in range(36)] + [("000000000098", 50.0, 50.0), ("000000000099", 10.0, 10.0)]


def listings(seed, n):
    """Rows of 60 places that open, close, move and change their category."""
    pick = random.Random(seed)
    times = [None, *(dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(8))]
    rows = []
    for _ in range(n):
        point = pick.choice([(-122.41 + pick.uniform(0, 0.08), 37.69 + pick.uniform(0, 0.07))] * 9 + [(None, 37.7), None])
        row = dict.fromkeys(PLACES.fieldNames()) | {
            "id": f"p{pick.randrange(60)}", "geometry": point, "basic_category": pick.choice(["gym", "GYM", "cafe", None]),
            "categories": pick.choice([None, (pick.choice(["fitness_trainer", "bar"]), [])]),
            "operating_status": pick.choice(["open", None, "closed", "temporarily_closed"]), "update_time": pick.choice(times),
        }
        rows += [tuple(row.values())] * pick.choice([1, 1, 1, 2])
    return rows


def expected(rows):
    at = {name: i for i, name in enumerate(PLACES.fieldNames())}
    value = lambda r, name: r[at[name]]
    age = lambda r: value(r, "update_time") or dt.datetime.min
    newest = {}
    for r in rows:
        newest[r[at["id"]]] = max(newest.get(r[at["id"]], dt.datetime.min), age(r))
    points = set()
    for r in rows:
        fits = (value(r, "basic_category") or "").lower() == "gym" or "fitness" in (value(r, "categories") or ("",))[0]
        if age(r) == newest[r[at["id"]]] and fits and value(r, "operating_status") != "closed" and None not in (value(r, "geometry") or (None,)):
            points.add((r[at["id"]], *value(r, "geometry")))

    def metres(lon, lat, lon2, lat2):
        x, y, u, v = map(math.radians, (lon, lat, lon2, lat2))
        return 2 * 6_371_008.8 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    out = []
    for key, lon, lat in AREAS:
        inner, outer = (len({i for i, x, y in points if metres(lon, lat, x, y) <= r}) for r in (804, 1609))
        rating = "Excellent" if inner >= 3 else "Good" if inner else "Fair" if outer >= 2 else "Poor" if outer else "Very Poor"
        out.append((key, inner, outer, rating))
    return sorted(out)


@pytest.mark.parametrize("turn", [1, -1])
def test_files_in_any_order_and_restarts(spark, tmp_path, monkeypatch, turn):
    monkeypatch.setattr(keyed_log, "WHOLE_EVERY", 3)
    areas = spark.createDataFrame(AREAS, "census_block_group string, centroid_lon double, centroid_lat double")
    rows = listings(5, 260)
    parts = [rows[i::5] for i in range(5)][::turn]
    source, folder = str(tmp_path / "arrivals"), str(tmp_path / "coverage")
    for n, part in enumerate(parts):
        spark.createDataFrame(part, PLACES).coalesce(1).write.mode("append").parquet(source)
        if n in (1, 4):  # a new stream each time goes on where the last one stopped
            found = CoverageStream(spark, folder, areas).run(source, max_files_per_trigger=1)
            assert sorted(map(tuple, found.collect())) == expected([r for p in parts[: n + 1] for r in p])
    stream = CoverageStream(spark, folder, areas)
    before = sorted(map(tuple, stream.coverage().collect()))
    stream.take(spark.createDataFrame(parts[4], PLACES), 4)  # the last batch again, as after a crash
    assert sorted(map(tuple, stream.coverage().collect())) == before


def test_only_areas_near_a_change_are_counted(spark, tmp_path):
    areas = spark.createDataFrame(AREAS, "census_block_group string, centroid_lon double, centroid_lat double")
    stream = CoverageStream(spark, str(tmp_path / "coverage"), areas)
    row = dict.fromkeys(PLACES.fieldNames()) | {"id": "a", "geometry": AREAS[0][1:], "basic_category": "gym"}
    stream.take(spark.createDataFrame([tuple(row.values())], PLACES), 0)
    moved = row | {"geometry": (10.0, 10.001), "update_time": dt.datetime(2024, 1, 1)}
    stream.take(spark.createDataFrame([tuple(moved.values())], PLACES), 1)
    counted = {r[0]: r[1] for r in spark.read.parquet(f"{stream.folder}/counts/batch_id=1").collect()}
    assert counted[AREAS[0][0]] == 0 and counted["000000000099"] == 1
    assert "000000000098" not in counted and AREAS[35][0] not in counted
