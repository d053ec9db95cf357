"""Geometry as plain Spark column expressions.

Boundaries are ``array<array<array<array<double>>>>``: parts, rings,
positions, ``[lon, lat]``.  A Polygon is one part.  Points are
``struct<lon, lat>``.  Everything here is a ``Column`` built from Spark's
JSON, array and math functions, so it runs inside the JVM with no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.config import EARTH_RADIUS_M
from sitescope.operators import lineage

_HEAD = "type string, coordinates string, _corrupt string"
_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"
_POLYGON_TEXT = "array<array<array<string>>>"
_MULTI_TEXT = "array<array<array<array<string>>>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all(arr: Column, pred) -> Column:
    """True when ``pred`` holds for every element (empty arrays pass)."""
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def parse_geojson(df: DataFrame, text: str, *, materialize: bool = True) -> DataFrame:
    """Add ``geography``, ``reason`` and ``vertex_count`` parsed from GeoJSON ``text``.

    ``reason`` is NULL for a valid Polygon or MultiPolygon, else the first of
    'missing', 'bad_json', 'bad_type', 'bad_ring' or 'bad_position' that
    applies; ``geography`` and ``vertex_count`` are NULL when it is set.

    The JSON is parsed once and, with ``materialize``, the parsed columns are
    checkpointed before validation.  The checks are higher-order functions
    that read the parsed arrays many times; without the cut, Catalyst folds
    the parse into each reference and the text is parsed again for every
    check.
    """
    base = df.columns
    t = F.col(text)
    head = F.from_json(t, _HEAD, {"columnNameOfCorruptRecord": "_corrupt"})
    poly = F.from_json(F.col("_h.coordinates"), _POLYGON)
    step1 = df.select(*base, head.alias("_h")).select(
        *base,
        "_h",
        # Numbers at the right depth; a Polygon whose numbers did not parse
        # is NULL, not [NULL].
        F.when((F.col("_h.type") == "Polygon") & poly.isNotNull(), F.array(poly))
        .when(F.col("_h.type") == "MultiPolygon", F.from_json(F.col("_h.coordinates"), _MULTI))
        .alias("_num"),
    )
    if materialize:
        step1 = lineage.materialize(step1)
    gtype = F.col("_h.type")
    coords = F.col("_h.coordinates")
    # Only rows whose numbers did not parse are read again as text, to tell a
    # wrong depth (bad_type) from a position that is not numeric (bad_position).
    poly_text = F.from_json(coords, _POLYGON_TEXT)
    txt = (
        F.when(F.col("_num").isNotNull(), F.lit(None))
        .when((gtype == "Polygon") & poly_text.isNotNull(), F.array(poly_text))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTI_TEXT))
    )
    step3 = step1.select(*base, "_h", "_num", txt.alias("_txt"))
    parts, parts_text = F.col("_num"), F.col("_txt")
    text_values = F.flatten(F.flatten(F.flatten(parts_text)))
    depth_ok = parts.isNotNull() | (
        parts_text.isNotNull() & _all(text_values, lambda v: v.isNull() | ~v.startswith("["))
    )

    def rings_valid(rings_of: Column) -> Column:
        return _all(
            rings_of,
            lambda part: (F.size(part) > 0)
            & _all(
                part,
                lambda ring: (F.size(ring) >= 4) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1)),
            ),
        )

    # Closure compares numbers when every position parsed as numbers, else text.
    rings_ok = F.when(parts.isNotNull(), rings_valid(parts)).otherwise(rings_valid(parts_text))
    positions_ok = parts.isNotNull() & _all(
        F.flatten(F.flatten(parts)),
        lambda pos: (F.size(pos) == 2)
        & F.get(pos, 0).between(-180.0, 180.0)
        & F.get(pos, 1).between(-90.0, 90.0),
    )
    head = F.col("_h")
    reason = (
        F.when(t.isNull() | (F.trim(t) == ""), F.lit("missing"))
        .when(head.isNull() | head["_corrupt"].isNotNull(), F.lit("bad_json"))
        .when(~gtype.isin("Polygon", "MultiPolygon") | gtype.isNull(), F.lit("bad_type"))
        .when(coords.isNull() | ~depth_ok, F.lit("bad_type"))
        .when(~rings_ok, F.lit("bad_ring"))
        .when(~positions_ok, F.lit("bad_position"))
    )
    step4 = step3.select(*base, "_num", reason.alias("reason"))
    geography = F.when(F.col("reason").isNull(), F.col("_num"))
    vertices = F.size(F.flatten(F.flatten(F.col("_num")))).cast("bigint")
    out = step4.select(
        *base,
        geography.alias("geography"),
        "reason",
        F.when(F.col("reason").isNull(), vertices).alias("vertex_count"),
    )
    return out


def geography_to_geojson(geography: Column | str) -> Column:
    """GeoJSON text of a geography: Polygon for one part, else MultiPolygon."""
    g = _col(geography)
    as_polygon = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.get(g, 0).alias("coordinates")))
    as_multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), g.alias("coordinates")))
    return F.when(g.isNull(), F.lit(None).cast("string")).when(F.size(g) == 1, as_polygon).otherwise(as_multi)


def point_to_geojson(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON Point text of ``[lon, lat]``."""
    return F.to_json(
        F.struct(F.lit("Point").alias("type"), F.array(_col(lon), _col(lat)).alias("coordinates"))
    )


def with_centroid(
    df: DataFrame, geography: str = "geography", *, materialize: bool = True, keep_geography: bool = False
) -> DataFrame:
    """Add ``centroid_lon``, ``centroid_lat`` and ``area_sq_deg`` of a geography.

    Planar area-weighted centroid in degrees.  Each ring's shoelace sums are
    taken after shifting to the first vertex, which keeps the cross products
    small.  The first ring of each part adds its absolute area and later
    rings (holes) subtract theirs whatever the winding.  A total area of 0
    falls back to the mean of the first rings' positions, closing positions
    excluded.  NULL geographies give NULLs.  Stages are separate projections
    so the lambdas read plain columns.  With ``materialize`` the result is
    checkpointed: every distance test reads the centroid, and a plan that
    kept it inline would evaluate the per-polygon lambdas once per pair.
    """
    base = df.columns
    g = F.col(geography)
    origin = F.get(F.get(F.get(g, 0), 0), 0)
    step1 = df.select(*base, *([] if keep_geography else [g]), F.get(origin, 0).alias("_x0"), F.get(origin, 1).alias("_y0"))
    x0, y0 = F.col("_x0"), F.col("_y0")

    def ring_sums(ring: Column) -> Column:
        edges = F.zip_with(
            F.slice(ring, 1, F.size(ring) - 1),
            F.slice(ring, 2, F.size(ring) - 1),
            lambda a, b: F.struct(
                ((F.get(a, 0) - x0) * (F.get(b, 1) - y0) - (F.get(b, 0) - x0) * (F.get(a, 1) - y0)).alias("c"),
                (F.get(a, 0) + F.get(b, 0) - 2 * x0).alias("sx"),
                (F.get(a, 1) + F.get(b, 1) - 2 * y0).alias("sy"),
            ),
        )
        zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
        return F.aggregate(
            edges,
            zero,
            lambda acc, e: F.struct(
                (acc["a2"] + e["c"]).alias("a2"),
                (acc["cx"] + e["sx"] * e["c"]).alias("cx"),
                (acc["cy"] + e["sy"] * e["c"]).alias("cy"),
            ),
        )

    # Signed area weight w = s*|a2|/2 (s = +1 for a part's first ring, -1
    # for holes); w times the ring centroid equals s*sign(a2)*moment/6.
    totals = F.aggregate(
        F.flatten(
            F.transform(
                g,
                lambda part: F.transform(
                    part,
                    lambda ring, j: F.struct(
                        F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
                        ring_sums(ring).alias("t"),
                    ),
                ),
            )
        ),
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, r: F.struct(
            (acc["w"] + r["s"] * F.abs(r["t"]["a2"]) / 2).alias("w"),
            (acc["mx"] + r["s"] * F.signum(r["t"]["a2"]) * r["t"]["cx"] / 6).alias("mx"),
            (acc["my"] + r["s"] * F.signum(r["t"]["a2"]) * r["t"]["cy"] / 6).alias("my"),
        ),
    )
    mean = F.aggregate(
        F.flatten(F.transform(g, lambda part: F.slice(F.get(part, 0), 1, F.size(F.get(part, 0)) - 1))),
        F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(0).alias("n")),
        lambda acc, p: F.struct(
            (acc["x"] + F.get(p, 0)).alias("x"), (acc["y"] + F.get(p, 1)).alias("y"), (acc["n"] + 1).alias("n")
        ),
    )
    step2 = step1.select(*base, *([] if keep_geography else [g]), "_x0", "_y0", totals.alias("_t"), mean.alias("_m"))
    w = F.col("_t.w")
    lon = F.when(w != 0, x0 + F.col("_t.mx") / w).otherwise(F.col("_m.x") / F.col("_m.n"))
    lat = F.when(w != 0, y0 + F.col("_t.my") / w).otherwise(F.col("_m.y") / F.col("_m.n"))
    has = g.isNotNull()
    out = step2.select(
        *base,
        F.when(has, lon).alias("centroid_lon"),
        F.when(has, lat).alias("centroid_lat"),
        F.when(has, w).alias("area_sq_deg"),
    )
    return lineage.materialize(out) if materialize else out


def haversine_m(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``.

    The ``asin`` argument is clamped with ``when`` rather than ``least`` so a
    NULL coordinate stays NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h))
    return 2 * EARTH_RADIUS_M * F.asin(root)


def earth_xyz(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the sphere."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    return (
        EARTH_RADIUS_M * F.cos(phi) * F.cos(lam),
        EARTH_RADIUS_M * F.cos(phi) * F.sin(lam),
        EARTH_RADIUS_M * F.sin(phi),
    )


def planar_area_m2(area_sq_deg: Column | str, lat: Column | str) -> Column:
    """Square degrees at latitude ``lat`` converted to square metres."""
    k = (math.pi / 180.0 * EARTH_RADIUS_M) ** 2
    return _col(area_sq_deg) * F.lit(k) * F.cos(F.radians(_col(lat)))
