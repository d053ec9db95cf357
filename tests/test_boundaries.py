"""Boundary validation over the real dirty tables against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import os

import duckdb

from sitescope import jobs


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_reason(text):
    if text is None or text.strip() == "":
        return "missing"
    try:
        g = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(g, dict):
        return "bad_json"
    kind, coords = g.get("type"), g.get("coordinates")
    if kind not in ("Polygon", "MultiPolygon") or coords is None:
        return "bad_type"
    parts = [coords] if kind == "Polygon" else coords

    def shaped(x, depth):
        if depth == 0:
            return not isinstance(x, list)
        return isinstance(x, list) and all(shaped(y, depth - 1) for y in x)

    if not shaped(parts, 4):
        return "bad_type"
    for part in parts:
        if not part:
            return "bad_ring"
        for ring in part:
            if len(ring) < 4 or ring[0] != ring[-1]:
                return "bad_ring"
    for part in parts:
        for ring in part:
            for pos in ring:
                if len(pos) != 2 or not all(_is_num(v) for v in pos):
                    return "bad_position"
                if not (-180 <= pos[0] <= 180 and -90 <= pos[1] <= 90):
                    return "bad_position"
    return None


def test_reasons_match_python(spark):
    for scale in ("sf0.01", "odd"):
        location = os.path.normpath(os.path.join(os.environ["TEST_DATA_DIR"], scale))
        got = {r["census_block_group"]: (r["reason"], r["vertex_count"]) for r in jobs.parsed_boundaries(spark, location).collect()}
        rows = duckdb.connect().execute(
            f"SELECT DISTINCT census_block_group, geometry FROM read_parquet('{location}/block_groups.parquet')"
        ).fetchall()
        assert len(got) == len({k for k, _ in rows})
        for key, text in rows:
            want = py_reason(text)
            assert got[key][0] == want, (key, got[key], want, (text or "")[:80])
            if want is None:
                g = json.loads(text)
                parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
                assert got[key][1] == sum(len(r) for p in parts for r in p)
