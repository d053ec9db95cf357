"""Which points lie in which polygons, in planar degrees.

Areas and points meet cell by cell as arrays. Cells are one to four times as wide as the areas laid on them, so
an area fills few cells, whatever its size. A cell with many points is cut into several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescope.operators.lineage import materialize
from sitescope.operators.spatial import CELL, DEFAULT_HOT_BROADCAST_ROWS, PART, shared_tasks, shuffle_partitions

#: Points or areas of a cell that one task takes on.
TASK_POINTS = 250_000

BOX = ["_min_x", "_max_x", "_min_y", "_max_y"]


class _Shapes:
    """Polygons as flat arrays: each edge from its lower to its upper end, so that neither winding nor starting point matter."""

    def __init__(self, geography: pa.ListArray):
        parts = geography.values
        rings = parts.values
        corners = rings.values
        self.parts, self.rings, self.points = (a.offsets.to_numpy() for a in (geography, parts, rings))
        at, values = corners.offsets.to_numpy()[:-1], corners.values.to_numpy(zero_copy_only=False)
        x, y = values[at], values[at + 1]
        ends = x[:-1], y[:-1], x[1:], y[1:]
        turned = (ends[3] < ends[1]) | ((ends[3] == ends[1]) & (ends[2] < ends[0]))
        self.low_x, self.low_y = np.where(turned, ends[2], ends[0]), np.where(turned, ends[3], ends[1])
        self.high_x, self.high_y = np.where(turned, ends[0], ends[2]), np.where(turned, ends[1], ends[3])
        # From one ring's last corner to the next ring's first there is no edge.
        self.real = np.ones(len(x), bool)
        self.real[self.points[1:] - 1] = False

    def contain(self, area: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether each point is inside any part's first ring and none of its holes, or on any ring; points in order of y.

        An edge is compared only with the points at its height, so a winding outline costs little more than a plain one.
        """
        rings = self.rings[self.parts[area] : self.parts[area + 1] + 1]
        first, last = self.points[rings[0]], self.points[rings[-1]] - 1
        low_x, low_y, high_x, high_y = (v[first:last] for v in (self.low_x, self.low_y, self.high_x, self.high_y))
        start, stop = np.searchsorted(y, low_y, "left"), np.searchsorted(y, high_y, "right")
        n = np.where(self.real[first:last], stop - start, 0)
        ends = np.concatenate([[0], np.cumsum(n)])
        met = np.arange(ends[-1]) + np.repeat(start - ends[:-1], n)
        of_edge = lambda v: np.repeat(v, n)
        at_x, at_y = x[met], y[met]
        # Equal if the point is on the edge's line, left smaller if the edge is to the right of the point.
        left, right = (at_x - of_edge(low_x)) * of_edge(high_y - low_y), of_edge(high_x - low_x) * (at_y - of_edge(low_y))
        on = np.flatnonzero(left == right)
        found = np.zeros(len(x), bool)
        found[met[on[(at_x[on] >= of_edge(np.minimum(low_x, high_x))[on]) & (at_x[on] <= of_edge(np.maximum(low_x, high_x))[on])]]] = True
        crosses = (left < right) & (at_y < of_edge(high_y))
        for begin, end in zip(rings, rings[1:]):
            spans = [slice(*ends[np.minimum(self.points[r : r + 2] - first, last - first)]) for r in range(begin, end)]
            odd = [np.bincount(met[s][crosses[s]], minlength=len(x)) % 2 == 1 for s in spans]
            if odd:
                found |= odd[0] & ~np.any(odd[1:], axis=0) if len(odd) > 1 else odd[0]
        return found


def _inside(near: pa.Table, points: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each area's row number with the row numbers of the points in it, if there are any."""
    shapes = _Shapes(near["geography"].combine_chunks())
    x, y = points["lon"].to_numpy(), points["lat"].to_numpy()
    order = np.argsort(y, kind="stable")
    x, y = x[order], y[order]
    min_x, max_x, min_y, max_y = (near[c].to_numpy() for c in BOX)
    starts, ends = np.searchsorted(y, min_y, "left"), np.searchsorted(y, max_y, "right")
    for area in np.flatnonzero(ends > starts):
        some = slice(starts[area], ends[area])
        close = starts[area] + np.flatnonzero((x[some] >= min_x[area]) & (x[some] <= max_x[area]))
        if len(close):
            found = close[shapes.contain(area, x[close], y[close])]
            if len(found):
                yield area, order[found]


def _meet(points: DataFrame, columns: list[str], areas: DataFrame, area_key: str, work: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """``work`` on the areas and the points of each cell, of which only ``columns`` are sent."""
    corners = F.flatten(F.flatten("geography"))
    along = lambda i: F.transform(corners, lambda p: F.get(p, i))
    boxes = areas.where("geography is not null").select(
        area_key, "geography", *[f(along(i)).alias(f"_{name}_{axis}") for i, axis in enumerate("xy") for name, f in (("min", F.array_min), ("max", F.array_max))]
    )
    width = F.greatest(F.expr("_max_x - _min_x"), F.expr("_max_y - _min_y"), F.lit(1e-6))
    boxes = boxes.withColumn("_cz", (2 * F.ceil(F.log2(width) / 2)).cast("int"))
    cell = lambda value: F.floor(F.col(value) / F.pow(F.lit(2.0), F.col("_cz")))
    span = lambda axis: F.explode(F.sequence(cell(f"_min_{axis}"), cell(f"_max_{axis}")))
    covered = materialize(boxes.withColumn("_cx", span("x")).withColumn("_cy", span("y")))
    cells = materialize(covered.select(*CELL).distinct())
    # Widths run from a millionth to 360 degrees, so there are 16 grids at most.
    grids = sorted(r[0] for r in cells.select("_cz").distinct().collect())
    placed = points.where("not isnan(lon) and not isnan(lat)").withColumn("_cz", F.explode(F.array(*[F.lit(g) for g in grids]).cast("array<int>")))
    placed = placed.withColumn("_cx", cell("lon")).withColumn("_cy", cell("lat")).withColumn("_share", F.xxhash64(*points.columns))
    placed = placed.join(F.broadcast(cells) if cells.count() <= DEFAULT_HOT_BROADCAST_ROWS else cells, CELL, "left_semi")
    near, reached = shared_tasks(covered, placed, area_key, TASK_POINTS)
    # The work lies in the comparisons, so small tasks are not to be merged by their size.
    tasks = shuffle_partitions(points)
    near = near.select(*PART, area_key, "geography", *BOX).repartition(tasks, *PART).groupBy(*PART)
    reached = reached.select(*PART, *columns).repartition(tasks, *PART).groupBy(*PART)
    return near.cogroup(reached).applyInArrow(work, schema)


def points_in_areas(points: DataFrame, areas: DataFrame, area_key: str) -> DataFrame:
    """The points' rows with the key of each area that they lie in; points: lon, lat and others; areas: key, geography."""
    columns = points.columns

    def pairs(near: pa.Table, reached: pa.Table) -> pa.Table:
        found = list(_inside(near, reached))
        owners = np.repeat([a for a, _ in found], [len(rows) for _, rows in found]).astype(np.int64)
        rows = reached.select(columns).take(np.concatenate([np.zeros(0, np.int64), *[rows for _, rows in found]]))
        return rows.add_column(0, area_key, near[area_key].take(owners))

    return _meet(points, columns, areas, area_key, pairs, T.StructType([areas.schema[area_key], *points.schema]))


def counts_in_areas(points: DataFrame, areas: DataFrame, area_key: str, by: str, name: str) -> DataFrame:
    """How many of the points lie in each area, per value of the column ``by`` (a string); no pairs are stored or moved."""

    def counts(near: pa.Table, reached: pa.Table) -> pa.Table:
        values = reached[by].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = values.indices.to_numpy()
        owners, kinds, numbers = [], [], []
        for area, rows in _inside(near, reached):
            n = np.bincount(codes[rows])
            kinds.append(np.flatnonzero(n))
            numbers.append(n[kinds[-1]])
            owners.append(np.full(len(kinds[-1]), area))
        owners, kinds, numbers = (np.concatenate([np.zeros(0, np.int64), *v]) for v in (owners, kinds, numbers))
        return pa.table({area_key: near[area_key].take(owners), by: values.dictionary.take(kinds), name: numbers})

    schema = T.StructType([areas.schema[area_key], points.schema[by], T.StructField(name, T.LongType())])
    return _meet(points, ["lon", "lat", by], areas, area_key, counts, schema).groupBy(area_key, by).agg(F.sum(name).alias(name))
