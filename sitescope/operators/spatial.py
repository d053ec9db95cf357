"""Distance joins between area centroids and facility points.

``radius_join`` finds every (area, facility row) pair within ``radius_m``
without evaluating all pairs.  Both sides are mapped to Earth-centred x, y, z
in metres and space is cut into cubes of side ``2r``.  An area lies in one
cube; a facility is copied to the cubes (normally eight) that its ``±r`` box
touches.  A chord is never longer than its arc, so a pair within ``r`` along
the sphere always shares a cube, and shares exactly one, so no pair is lost
or repeated.  Poles and the antimeridian need no special case.  The cube
equi-join is followed by a cheap chord test and the exact haversine test.

Plan shape:

* When the copied facility side is provably small (its row count is checked
  against ``broadcast_rows``), it is broadcast and the area side is
  hash-partitioned by area key, so nothing downstream reshuffles pairs.
* Otherwise both sides shuffle on the cube.  Cubes whose candidate work
  (areas x facility copies) exceeds ``task_pairs`` are hot: their areas are
  split into rows and their facilities into columns of a grid, each by a hash
  of its key, and every field of the grid is a task of its own.  So neither a
  city with many areas nor one area amid very many facilities lands in one task.

Either way the output carries the partition columns ``_cx, _cy, _cz, _salt``.
Grouping by them plus area and facility key needs no new shuffle, because the
join output is already clustered by a subset of those keys.  An area's
facilities may be spread over several fields, so its totals group by its key alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitescope.config import EARTH_RADIUS_M
from sitescope.functions.geo import earth_xyz, haversine_m
from sitescope.operators import reach
from sitescope.operators.lineage import materialize

CELL = ["_cx", "_cy", "_cz"]
PART = [*CELL, "_salt"]
# Half the circumference: no two points on the sphere are farther apart.
MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_TASK_PAIRS = 5_000_000
DEFAULT_HOT_BROADCAST_ROWS = 100_000
DEFAULT_COMPARISONS = 200_000
DEFAULT_CELL_COMPARISONS = 8
DEFAULT_TASK_POINTS = 1_000_000


def _cell_side(radius_m: float) -> tuple[float, float]:
    """(padded radius, cube side) for a search radius."""
    pad = radius_m * (1 + 1e-9) + 1e-3
    return pad, 2 * pad


def _with_xyz(df: DataFrame, lon: str, lat: str, prefix: str) -> DataFrame:
    x, y, z = earth_xyz(lon, lat)
    return df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)


def _area_cells(areas: DataFrame, side: float) -> DataFrame:
    return areas.select(
        "*",
        *[F.floor(F.col(f"_a{c}") / side).cast("int").alias(f"_c{c}") for c in "xyz"],
    )


def _facility_cells(facilities: DataFrame, pad: float, side: float) -> DataFrame:
    def span(c: str) -> Column:
        v = F.col(f"_f{c}")
        return F.sequence(F.floor((v - pad) / side).cast("int"), F.floor((v + pad) / side).cast("int"))

    return (
        facilities.withColumn("_cx", F.explode(span("x")))
        .withColumn("_cy", F.explode(span("y")))
        .withColumn("_cz", F.explode(span("z")))
    )


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    spark = df.sparkSession
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        return spark.sparkContext.defaultParallelism


def radius_join(
    areas: DataFrame,
    facilities: DataFrame,
    radius_m: float,
    *,
    area_key: str = "census_block_group",
    fac_key: str = "place_id",
    area_lon: str = "centroid_lon",
    area_lat: str = "centroid_lat",
    fac_lon: str = "longitude",
    fac_lat: str = "latitude",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    task_pairs: int = DEFAULT_TASK_PAIRS,
    facility_rows: int | None = None,
) -> DataFrame:
    """All (area row, facility row) pairs within ``radius_m`` metres, inclusive.

    Returns every column of both inputs plus ``distance_m`` and the partition
    columns ``PART``.  Rows with NULL coordinates never match.  Column names of
    the two sides must not overlap.  Rows with one ``fac_key`` stay together; without
    such a column, facilities are told apart by their coordinates.  ``facility_rows`` may
    pass a known row count of ``facilities`` to skip the size check's count.
    """
    pad, side = _cell_side(min(radius_m, MAX_DISTANCE_M))
    a = _with_xyz(
        areas.filter(F.col(area_lon).isNotNull() & F.col(area_lat).isNotNull()), area_lon, area_lat, "_a"
    )
    f = _with_xyz(
        facilities.filter(F.col(fac_lon).isNotNull() & F.col(fac_lat).isNotNull()), fac_lon, fac_lat, "_f"
    )
    a = _area_cells(a, side)
    fx = _facility_cells(f, pad, side)

    n_fac = facility_rows if facility_rows is not None else f.count()
    if n_fac * 8 <= broadcast_rows:
        # Small facility side: broadcast it; cluster areas by key for later
        # groupings.  The partition count is explicit because the work lies in
        # the join: a few thousand areas can meet millions of candidates, and
        # size-based coalescing would fold them into one task.
        a = a.repartition(shuffle_partitions(areas), area_key).withColumn("_salt", F.lit(0))
        pairs = a.join(F.broadcast(fx), CELL, "inner")
    else:
        area_counts = a.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_na"))
        fac_counts = fx.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_nf"))
        # As many fields as the work needs, about as wide as they are high.
        fields = F.ceil(F.col("_na") * F.col("_nf") / task_pairs)
        rows = F.least(F.col("_na"), F.ceil(F.sqrt(fields * F.col("_na") / F.col("_nf"))))
        hot = area_counts.join(fac_counts, CELL, "inner").filter(F.col("_na") * F.col("_nf") > task_pairs)
        hot = hot.withColumn("_rows", rows.cast("int")).select(*CELL, "_rows", F.least("_nf", F.ceil(fields / F.col("_rows"))).cast("int").alias("_columns"))
        n_hot = hot.count()
        if n_hot == 0:
            a = a.withColumn("_salt", F.lit(0))
            fx = fx.withColumn("_salt", F.lit(0))
        else:
            hot_side = F.broadcast(hot) if n_hot <= DEFAULT_HOT_BROADCAST_ROWS else hot
            n_rows, n_columns = (F.coalesce(F.col(c), F.lit(1)) for c in ("_rows", "_columns"))
            part = lambda n, *key: F.pmod(F.xxhash64(*key), n).cast("int")
            every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
            names = [fac_key] if fac_key in facilities.columns else [fac_lon, fac_lat]
            a = a.join(hot_side, CELL, "left").withColumn("_column", every(n_columns))
            a = a.withColumn("_salt", part(n_rows, area_key) * n_columns + F.col("_column"))
            fx = fx.join(hot_side, CELL, "left").withColumn("_row", every(n_rows))
            fx = fx.withColumn("_salt", F.col("_row") * n_columns + part(n_columns, *names)).drop("_row", "_rows", "_columns")
            a = a.drop("_column", "_rows", "_columns")
        pairs = a.join(fx, PART, "inner")

    chord2 = (
        F.pow(F.col("_ax") - F.col("_fx"), 2)
        + F.pow(F.col("_ay") - F.col("_fy"), 2)
        + F.pow(F.col("_az") - F.col("_fz"), 2)
    )
    dist = haversine_m(area_lon, area_lat, fac_lon, fac_lat)
    return (
        pairs.filter(chord2 <= pad * pad)
        .withColumn("distance_m", dist)
        .filter(F.col("distance_m") <= radius_m)
        .drop("_ax", "_ay", "_az", "_fx", "_fy", "_fz")
    )


def points_near(points: DataFrame, others: DataFrame, radius_m: float, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows of ``points`` that may lie within ``radius_m`` of one of ``others`` (longitude, latitude).

    None in reach is missing, and some may be up to a few radii away: whole cubes are kept, no distance is computed.
    """
    pad, side = _cell_side(min(radius_m, MAX_DISTANCE_M))
    near = _facility_cells(_with_xyz(others.select("longitude", "latitude").dropna(), "longitude", "latitude", "_f"), pad, side)
    own = _area_cells(_with_xyz(points, lon, lat, "_a"), side)
    return own.join(near.select(*CELL).distinct(), CELL, "left_semi").select(*points.columns)


def nearest_per_id(pairs: DataFrame, area_key: str, fac_key: str, payload: Sequence[str] = ()) -> DataFrame:
    """One row per (area, facility id): the id's closest row within the pairs."""
    best = F.min_by(
        F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None),
        F.struct(F.col("distance_m"), *[F.col(c) for c in payload]),
    )
    out = pairs.groupBy(*PART, area_key, fac_key).agg(
        F.min("distance_m").alias("distance_m"), best.alias("_payload")
    )
    return out.select(*PART, area_key, fac_key, "distance_m", *[F.col(f"_payload.{c}").alias(c) for c in payload])


#: How many times each nested cube of the nearest search is wider than the next: large steps where there are few cubes,
#: then halves, so that every area meets only a few dozen cubes at a time.  The last are about 100 m wide.
NESTING = (8, 8, 8, 4, 2, 2, 2, 2)
#: Cubes with more places than this are halved further, down to about 3 m.
CUBE_PLACES = 16
FURTHER_HALVES = 5


def _sides(nesting: Sequence[int]) -> list[float]:
    """Sides of the nested cubes, largest first, from half the Earth's radius."""
    return [EARTH_RADIUS_M / 2 / math.prod(nesting[:level]) for level in range(len(nesting) + 1)]


def _cell_of(prefix: str, side: float) -> Column:
    return F.struct(*[F.floor(F.col(f"{prefix}{c}") / side).alias(c) for c in "xyz"])


def _parent(cell: str, times: int) -> Column:
    """The cube, so many times as wide, that holds a cube."""
    return F.struct(*[F.floor(F.col(f"{cell}.{c}") / times).alias(c) for c in "xyz"])


def _first_per_place(facilities: DataFrame, k: int, fac_key: str, payload: Sequence[str], fac_lon: str, fac_lat: str) -> DataFrame:
    """Located facilities without those that ``k`` smaller ids at the very same place come before, from everywhere."""
    rows = facilities.where(F.col(fac_lon).isNotNull() & F.col(fac_lat).isNotNull()).select(fac_key, *payload, fac_lon, fac_lat)
    if k > 1:
        rows = rows.dropDuplicates([fac_key, fac_lon, fac_lat])
    order = Window.partitionBy(fac_lon, fac_lat).orderBy(fac_key, *payload)
    return rows.withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= k).drop("_turn")


def _nesting_for(points: DataFrame) -> tuple[int, ...]:
    """``NESTING`` with as many more halves as the fullest of the last cubes needs; each cuts a surface in four."""
    cubes = points.groupBy(_cell_of("_f", _sides(NESTING)[-1])).agg(F.count("*").alias("n"))
    fullest = cubes.agg(F.max("n")).first()[0] or 1
    return NESTING + (2,) * min(FURTHER_HALVES, max(0, math.ceil(math.log(fullest / CUBE_PLACES, 4))))


def _nested_cells(points: DataFrame, fac_key: str, nesting: Sequence[int]) -> list[DataFrame]:
    """Per nesting level, largest cubes first: each occupied cube, the box around its points and a count of ids.

    An id with rows in several cubes is counted in one of them, so sums of counts never exceed the distinct ids.
    """
    ids = points.groupBy(fac_key).agg(F.min("_cell").alias("_cell")).groupBy("_cell").agg(F.count("*").alias("_n"))
    cells = points.groupBy("_cell").agg(*_box("_f")).join(ids, "_cell", "left").fillna(0, ["_n"])
    levels = [materialize(cells)]
    merged = [f(f"_f{end}{c}").alias(f"_f{end}{c}") for c in "xyz" for f, end in ((F.min, "lo"), (F.max, "hi"))]
    for level in range(len(nesting), 0, -1):
        levels.append(levels[-1].groupBy(_parent("_cell", nesting[level - 1]).alias("_cell")).agg(*merged, F.sum("_n").alias("_n")))
        if level == len(NESTING) + 1:
            levels[-1] = materialize(levels[-1])
    return levels[::-1]


def _box(prefix: str) -> list[Column]:
    """Aggregates for the box around the points of a group: its least and greatest x, y and z."""
    return [f(f"{prefix}{c}").alias(f"{prefix}{end}{c}") for c in "xyz" for f, end in ((F.min, "lo"), (F.max, "hi"))]


def _box_distances() -> tuple[Column, Column]:
    """Least and greatest straight distance that a point of an area box can have from one of a facility box."""
    gaps = [F.greatest(F.col(f"_flo{c}") - F.col(f"_ahi{c}"), F.col(f"_alo{c}") - F.col(f"_fhi{c}"), F.lit(0.0)) for c in "xyz"]
    spans = [F.greatest(F.col(f"_fhi{c}") - F.col(f"_alo{c}"), F.col(f"_ahi{c}") - F.col(f"_flo{c}")) for c in "xyz"]
    return F.sqrt(sum(g * g for g in gaps)), F.sqrt(sum(s * s for s in spans))


def _near_pairs(
    areas: DataFrame, facilities: DataFrame, k: int, *, area_key: str, fac_key: str, payload: Sequence[str],
    area_lon: str, area_lat: str, fac_lon: str, fac_lat: str,
) -> DataFrame:
    """Area and facility rows among which are each area's ``k`` nearest ids, with ``distance_m``.

    Space is cut into nested cubes.  From the largest to the smallest, a group of neighbouring areas keeps the
    cubes that can hold one of their ``k`` nearest ids: those whose box begins no farther away than the distance
    within which other boxes are sure to hold ``k`` ids.  Groups are one size smaller than the cubes they meet, and
    single areas at the end, so a crowded place costs a few groups, not all its areas, on the way down.  Only
    facilities in the last cubes kept are compared, and the cubes are the smaller the denser facilities lie, so an
    area meets about as many in a large table as in a small one.
    """
    points = materialize(_with_xyz(_first_per_place(facilities, k, fac_key, payload, fac_lon, fac_lat), fac_lon, fac_lat, "_f"))
    nesting = _nesting_for(points)
    sides = _sides(nesting)
    points = points.withColumn("_cell", _cell_of("_f", sides[-1]))
    located = areas.where(F.col(area_lon).isNotNull() & F.col(area_lat).isNotNull())
    located = materialize(_with_xyz(located.select(area_key, area_lon, area_lat), area_lon, area_lat, "_a"))
    origin = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in "xyz"])
    least, greatest = _box_distances()
    # At most a few dozen of the largest cubes touch the sphere, so every group starts with all of them.
    kept = None
    for depth, cells in enumerate(_nested_cells(points, fac_key, nesting)):
        if depth < len(nesting):
            groups = located.groupBy(_cell_of("_a", sides[depth + 1]).alias("_group")).agg(*_box("_a"))
            groups = groups.withColumn("_within", _parent("_group", nesting[depth]))
        else:
            ends = [F.col(f"_a{c}").alias(f"_a{end}{c}") for c in "xyz" for end in ("lo", "hi")]
            groups = located.select(F.struct(area_key, area_lon, area_lat).alias("_group"), *ends, _cell_of("_a", sides[depth]).alias("_within"))
        if kept is None:
            met = groups.withColumn("_up", origin).join(cells.withColumn("_up", origin), "_up")
        else:
            met = groups.join(kept, "_within").join(cells.withColumn("_up", _parent("_cell", nesting[depth - 1])), "_up")
            # What was sure for the larger group is sure for this one.
            met = met.where(F.col("_sure_reach").isNull() | (least <= F.col("_sure_reach") + 1))
        met = met.select("_group", "_cell", "_n", least.alias("_from"), greatest.alias("_to"))
        met = met.withColumn("_sure", F.sum("_n").over(Window.partitionBy("_group").orderBy("_to")))
        met = met.withColumn("_reach", F.min(F.when(F.col("_sure") >= k, F.col("_to"))).over(Window.partitionBy("_group")))
        # A metre of slack covers rounding; with fewer than k ids in all, everything stays.
        met = met.where(F.col("_reach").isNull() | (F.col("_from") <= F.col("_reach") + 1))
        kept = met.select(F.col("_group").alias("_within"), F.col("_cell").alias("_up"), F.col("_reach").alias("_sure_reach"))
        if len(NESTING) == depth < len(nesting):
            # Further halves start from stored cubes, so that no single task runs the joins of all levels.
            kept = materialize(kept)
    pairs = kept.select("_within.*", F.col("_up").alias("_cell")).join(points, "_cell")
    return pairs.select(area_key, fac_key, *payload, haversine_m(area_lon, area_lat, fac_lon, fac_lat).alias("distance_m"))


def nearest_facility(
    areas: DataFrame,
    facilities: DataFrame,
    *,
    area_key: str = "census_block_group",
    fac_key: str = "place_id",
    payload: Sequence[str] = (),
    area_lon: str = "centroid_lon",
    area_lat: str = "centroid_lat",
    fac_lon: str = "longitude",
    fac_lat: str = "latitude",
) -> DataFrame:
    """Nearest facility row of every area with coordinates, with no distance cap.

    Ties go to the smaller id, then the smaller payload.  Returns ``area_key, fac_key, *payload,
    distance_m``; areas are absent only when there are no facilities at all.
    """
    pairs = _near_pairs(
        areas, facilities, 1, area_key=area_key, fac_key=fac_key, payload=payload,
        area_lon=area_lon, area_lat=area_lat, fac_lon=fac_lon, fac_lat=fac_lat,
    )
    best = pairs.groupBy(area_key).agg(F.min(F.struct("distance_m", fac_key, *payload)).alias("_b"))
    return materialize(best.select(area_key, *[F.col(f"_b.{c}").alias(c) for c in (fac_key, *payload, "distance_m")]))


def k_nearest(
    areas: DataFrame,
    facilities: DataFrame,
    k: int,
    *,
    area_key: str = "census_block_group",
    fac_key: str = "place_id",
    area_lon: str = "centroid_lon",
    area_lat: str = "centroid_lat",
    fac_lon: str = "longitude",
    fac_lat: str = "latitude",
) -> DataFrame:
    """The ``k`` nearest distinct facility ids of every area, ranked 1..k by distance, then id.

    Each id stands at its closest row.  An area has fewer rows only when there are fewer than ``k`` ids.
    """
    pairs = _near_pairs(
        areas, facilities, k, area_key=area_key, fac_key=fac_key, payload=(),
        area_lon=area_lon, area_lat=area_lat, fac_lon=fac_lon, fac_lat=fac_lat,
    )
    per_id = pairs.groupBy(area_key, fac_key).agg(F.min("distance_m").alias("distance_m"))
    order = Window.partitionBy(area_key).orderBy("distance_m", fac_key)
    ranked = per_id.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(ranked.select(area_key, "rank", fac_key, "distance_m"))


def radius_counts(
    pairs_per_id: DataFrame, radii: Sequence[float], area_key: str = "census_block_group"
) -> DataFrame:
    """Distinct facility ids per area within each radius, from per-id pairs.

    Returns ``area_key`` and one column ``within_<i>`` per radius, in order.
    """
    return pairs_per_id.groupBy(area_key).agg(
        *[F.count_if(F.col("distance_m") <= r).alias(f"within_{i}") for i, r in enumerate(radii)]
    )


def by_places(facilities: DataFrame, fac_key: str = "place_id", fac_lon: str = "longitude", fac_lat: str = "latitude", values: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Located facilities as distinct (id, longitude, latitude, values): the ids that lie in one place, and those in several.

    An id in one place has one distance to an area, so its pairs need no grouping.
    """
    rows = facilities.where(F.col(fac_lon).isNotNull() & F.col(fac_lat).isNotNull()).select(fac_key, fac_lon, fac_lat, *values).distinct()
    rows = materialize(rows.withColumn("_places", F.count("*").over(Window.partitionBy(fac_key))))
    return rows.where("_places = 1").drop("_places"), rows.where("_places > 1").drop("_places")


def shared_tasks(a: DataFrame, f: DataFrame, area_key: str, task_points: int) -> tuple[DataFrame, DataFrame]:
    """Areas and facilities (with ``_share``) of common cubes with their task in ``PART``: a cube is a grid of tasks if it is full."""
    parts = lambda n: F.ceil(F.count("*") / task_points).cast("int").alias(n)
    cubes = materialize(a.groupBy(*CELL).agg(parts("_rows")).join(f.groupBy(*CELL).agg(parts("_columns")), CELL))
    if cubes.count() <= DEFAULT_HOT_BROADCAST_ROWS:
        cubes = F.broadcast(cubes)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    a = a.join(cubes, CELL).withColumn("_column", every("_columns"))
    a = a.withColumn("_salt", F.pmod(F.xxhash64(area_key), "_rows") * F.col("_columns") + F.col("_column"))
    f = f.join(cubes, CELL).withColumn("_row", every("_rows"))
    return a, f.withColumn("_salt", F.col("_row") * F.col("_columns") + F.pmod("_share", "_columns"))


def counts_within(
    areas: DataFrame,
    facilities: DataFrame,
    radii: Sequence[float],
    *,
    area_key: str = "census_block_group",
    fac_key: str = "place_id",
    area_lon: str = "centroid_lon",
    area_lat: str = "centroid_lat",
    fac_lon: str = "longitude",
    fac_lat: str = "latitude",
    comparisons: int = DEFAULT_COMPARISONS,
    cell_comparisons: int = DEFAULT_CELL_COMPARISONS,
    task_points: int = DEFAULT_TASK_POINTS,
) -> DataFrame:
    """Distinct facility ids within each radius (inclusive) of every area: ``area_key`` and ``within_<i>`` per radius.

    Areas meet the facilities of their cube as arrays, so neither pairs nor their distances are ever stored or
    moved: a facility is sent to the few cubes in its reach, whatever their density. A cube with more than
    ``task_points`` areas or facilities is cut into a grid of tasks. ``comparisons`` and ``cell_comparisons`` are those
    of ``reach.points_within``. ``areas`` has one row per key; areas with nothing in reach are absent.
    """
    names = [f"within_{i}" for i in range(len(radii))]
    chords = [2 * EARTH_RADIUS_M * math.sin(r / 2 / EARTH_RADIUS_M) if r < MAX_DISTANCE_M else 3 * EARTH_RADIUS_M for r in radii]
    pad, side = _cell_side(min(max(radii), MAX_DISTANCE_M))
    alone, several = by_places(facilities, fac_key, fac_lon, fac_lat)
    # Only ids with several places have to be told apart.
    f = alone.withColumn("_id", F.lit(None).cast("bigint")).unionByName(several.withColumn("_id", F.xxhash64(fac_key)))
    f = _with_xyz(f, fac_lon, fac_lat, "_f").where(~F.isnan("_fx")).select("_id", F.xxhash64(fac_key).alias("_share"), "_fx", "_fy", "_fz")
    f = _facility_cells(f, pad, side)
    a = _with_xyz(areas.where(F.col(area_lon).isNotNull() & F.col(area_lat).isNotNull()), area_lon, area_lat, "_a").where(~F.isnan("_ax"))
    a = materialize(_area_cells(a.select(area_key, "_ax", "_ay", "_az"), side))

    a, f = shared_tasks(a, f, area_key, task_points)

    def count(near: pa.Table, reached: pa.Table) -> pa.Table:
        if not near.num_rows or not reached.num_rows:
            return pa.table({area_key: near[area_key].slice(0, 0), **{n: pa.array([], pa.int64()) for n in names}})
        origins, points = (np.stack([t[f"_{p}{c}"].to_numpy() for c in "xyz"], axis=1) for t, p in ((near, "a"), (reached, "f")))
        single = reached["_id"].is_null().to_numpy()
        found = reach.points_within(origins, points[single], chords, comparisons, cell_comparisons)
        found += reach.ids_within(origins, points[~single], reached["_id"].drop_null().to_numpy(), chords)
        return pa.table({area_key: near[area_key], **{n: found[:, i] for i, n in enumerate(names)}})

    near = a.select(*PART, area_key, "_ax", "_ay", "_az").groupBy(*PART)
    reached = f.select(*PART, "_id", "_fx", "_fy", "_fz").groupBy(*PART)
    schema = T.StructType([areas.schema[area_key], *[T.StructField(n, T.LongType()) for n in names]])
    counts = near.cogroup(reached).applyInArrow(count, schema).groupBy(area_key).agg(*[F.sum(n).alias(n) for n in names])
    return materialize(counts.where(F.greatest(*names, F.lit(0)) > 0))


def totals_within(
    areas: DataFrame,
    facilities: DataFrame,
    radius_m: float,
    per: str,
    sums: Sequence[str] = (),
    flags: Sequence[str] = (),
    *,
    area_key: str = "census_block_group",
    fac_key: str = "place_id",
    area_lon: str = "centroid_lon",
    area_lat: str = "centroid_lat",
    fac_lon: str = "longitude",
    fac_lat: str = "latitude",
    comparisons: int = DEFAULT_COMPARISONS,
    cell_comparisons: int = DEFAULT_CELL_COMPARISONS,
    task_points: int = DEFAULT_TASK_POINTS // 4,
) -> DataFrame:
    """What each area has in facilities within the radius (``per`` the area key), or each facility id in areas (``per`` its key).

    Returns the key, how many of the others are in reach (``reached``), and the sums and bitwise ors of their columns,
    which hold no NULL and are the same in all rows of an id. As in ``counts_within``, no pairs are stored or moved.
    Whatever has nothing in reach is absent.
    """
    values, of_area = [*sums, *flags], per == area_key
    others = facilities if of_area else areas
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / 2 / EARTH_RADIUS_M) if radius_m < MAX_DISTANCE_M else 3 * EARTH_RADIUS_M
    pad, side = _cell_side(min(radius_m, MAX_DISTANCE_M))
    alone, several = by_places(facilities, fac_key, fac_lon, fac_lat, values if of_area else ())
    f = alone.withColumn("_single", F.lit(True)).unionByName(several.withColumn("_single", F.lit(False)))
    f = _with_xyz(f.withColumn("_share", F.xxhash64(fac_key)), fac_lon, fac_lat, "_f").where(~F.isnan("_fx"))
    f = _facility_cells(f, pad, side)
    a = _with_xyz(areas.where(F.col(area_lon).isNotNull() & F.col(area_lat).isNotNull()), area_lon, area_lat, "_a").where(~F.isnan("_ax"))
    a = materialize(_area_cells(a.select(area_key, "_ax", "_ay", "_az", *(() if of_area else values)), side))
    a, f = shared_tasks(a, f, area_key, task_points)
    types = [T.LongType() if isinstance(others.schema[v].dataType, T.IntegralType) else T.DoubleType() for v in values]
    schema = T.StructType([T.StructField(per, T.StringType()), *[T.StructField(n, t) for n, t in zip(["reached", *values], [T.LongType(), *types])]])

    def total(near: pa.Table, reached: pa.Table) -> pa.Table:
        out = [pa.table({per: pa.array([], pa.string()), "reached": pa.array([], pa.int64()), **{v: pa.array([], pa.int64() if isinstance(t, T.LongType) else pa.float64()) for v, t in zip(values, types)}})]
        single = reached["_single"].to_numpy() if reached.num_rows else np.zeros(0, bool)
        origins = np.stack([near[f"_a{c}"].to_numpy() for c in "xyz"], axis=1)
        for alone in (True, False):
            rows = reached.filter(pa.array(single == alone))
            if not rows.num_rows or not near.num_rows:
                continue
            points = np.stack([rows[f"_f{c}"].to_numpy() for c in "xyz"], axis=1)
            # One row per id: its number is that of its row, or, of several places, that of its name.
            names = rows[fac_key].combine_chunks().dictionary_encode()
            ids = np.arange(len(points)) if alone else names.indices.to_numpy()
            first = np.unique(ids, return_index=True)[1]
            own, met = (near, rows.take(first)) if of_area else (rows.take(first), near)
            column = lambda v: met[v].to_numpy().astype(np.int64 if pa.types.is_integer(met[v].type) else np.float64)
            found = reach.Totals(own.num_rows, [np.ones(met.num_rows, np.int64), *map(column, sums)], list(map(column, flags)))
            if alone and len(origins) * len(points) > comparisons:
                found.add_within(*((origins, points) if of_area else (points, origins)), chord, cell_comparisons)
            else:
                for asked, those in reach.id_pairs_within(origins, points, ids, chord):
                    found.add(*((asked, those) if of_area else (those, asked)))
            columns = [own[per], *[pa.array(v.astype(np.int64 if v.dtype.kind == "i" else np.float64)) for v in (*found.sums, *found.flags)]]
            out.append(pa.table(columns, names=out[0].column_names).filter(pa.array(found.sums[0] > 0)))
        return pa.concat_tables(out)

    near = a.select(*PART, area_key, "_ax", "_ay", "_az", *(() if of_area else values)).groupBy(*PART)
    reached = f.select(*PART, fac_key, "_single", "_fx", "_fy", "_fz", *(values if of_area else ())).groupBy(*PART)
    merged = [*[F.sum(v).alias(v) for v in ("reached", *sums)], *[F.bit_or(v).alias(v) for v in flags]]
    return materialize(near.cogroup(reached).applyInArrow(total, schema).groupBy(per).agg(*merged))
