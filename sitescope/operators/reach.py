"""Counting the points within a distance of many others, with arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Metres by which rounding may move a boundary; closer calls are left to the distance itself.
SLACK = 0.01
#: Distances taken at once.
BATCH = 250_000


def _squared(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> np.ndarray:
    """Squared distances of points given as their x, y and z."""
    x, y, z = (p - q for p, q in zip(a, b))
    return x * x + y * y + z * z


def _batches(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of items whose lengths add up to about ``BATCH``."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BATCH, "right")))
        yield slice(start, stop)
        start = stop


def ids_within(origins: np.ndarray, points: np.ndarray, ids: np.ndarray, chords: Sequence[float]) -> np.ndarray:
    """Per origin and chord, the distinct ids with a point in reach, from every distance."""
    found = np.zeros((len(origins), len(chords)), dtype=np.int64)
    if not len(points):
        return found
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    step = max(1, BATCH // len(points))
    for i in range(0, len(origins), step):
        nearest = np.minimum.reduceat(_squared(origins[i : i + step].T[:, :, None], points.T[:, None]), starts, axis=1)
        for c, chord in enumerate(chords):
            found[i : i + step, c] = (nearest <= chord * chord).sum(axis=1)
    return found


def stretches_within(origins: np.ndarray, points: np.ndarray, chords: Sequence[float], cell_comparisons: int) -> Iterator[tuple]:
    """The points in reach of each origin, as stretches of an order of all points.

    Yields the chord's number, the order, the origins, and where the stretch of each begins and ends. The points are
    laid out in strips and sorted along them. A circle covers one stretch of each strip, which
    two searches find; distances are taken only at the stretch's ends. Squares as wide as a strip hold about
    ``cell_comparisons`` points.
    """
    up = origins.mean(axis=0)
    up = up / np.linalg.norm(up) if np.linalg.norm(up) > 1 else np.array([0.0, 0.0, 1.0])
    east = np.cross(up, np.eye(3)[np.abs(up).argmin()])
    east /= np.linalg.norm(east)
    axes = np.stack([east, np.cross(up, east), up])
    flat, spots = origins @ axes.T, points @ axes.T
    # Neighbours ask for neighbouring stretches, which are then still at hand.
    turn = np.lexsort((flat[:, 0], flat[:, 1] // (min(chords) / 8 + SLACK)))
    flat, own = flat[turn], [axis[turn] for axis in origins.T]
    # Seen from above, distances are too short by no more than the heights differ.
    heights = max(flat[:, 2].max(), spots[:, 2].max()) - min(flat[:, 2].min(), spots[:, 2].min())
    low, extent = spots[:, :2].min(axis=0), np.ptp(spots[:, :2], axis=0)
    width = extent[0] + 1
    for c, chord in enumerate(chords):
        strip = np.clip(np.sqrt(cell_comparisons * extent[0] * extent[1] / len(points)), chord / 500, chord / 4) + SLACK
        rows = ((spots[:, 1] - low[1]) // strip).astype(np.int64)
        keys = rows * width * 2 + spots[:, 0] - low[0]
        order = np.argsort(keys)
        keys, ordered = keys[order], [axis[order] for axis in points.T]
        first = np.floor((flat[:, 1] - chord - SLACK - low[1]) / strip).astype(np.int64)
        last = np.floor((flat[:, 1] + chord + SLACK - low[1]) / strip).astype(np.int64)
        for k in range(int((last - first).max()) + 1):
            row = first + k
            some = np.flatnonzero((row >= 0) & (row <= rows.max()) & (row <= last))
            row, x, y = row[some], flat[some, 0] - low[0], flat[some, 1] - low[1]
            below, above = row * strip - y, (row + 1) * strip - y
            near, far = np.maximum(np.maximum(below, -above), 0), np.maximum(-below, above)
            reach = np.sqrt(np.maximum(chord**2 - near**2, 0)) + SLACK
            sure = np.sqrt(np.maximum(chord**2 - heights**2 - far**2, 0)) - SLACK
            at = lambda end, side: np.searchsorted(keys, row * width * 2 + np.clip(end, -0.5, width), side)
            start, stop = at(x - reach, "left"), at(x + reach, "right")
            inner = np.where(sure > 0, at(x - sure, "left"), stop)
            outer = np.where(sure > 0, at(x + sure, "right"), stop)
            yield c, order, turn[some], inner, outer
            for begin, end in ((start, inner), (outer, stop)):
                lengths = np.maximum(end - begin, 0)
                for part in _batches(lengths):
                    n = lengths[part]
                    asked = np.repeat(some[part], n)
                    met = np.arange(len(asked)) + np.repeat(begin[part] - (np.cumsum(n) - n), n)
                    close = _squared([axis[asked] for axis in own], [axis[met] for axis in ordered]) <= chord * chord
                    yield c, order, turn[asked[close]], met[close], met[close] + 1


def points_within(origins: np.ndarray, points: np.ndarray, chords: Sequence[float], comparisons: int, cell_comparisons: int) -> np.ndarray:
    """Per origin and chord, the points in reach; origins and points: rows of x, y and z on the sphere.

    Up to ``comparisons`` distances are simply taken; more are avoided by ``stretches_within``.
    """
    if len(origins) * len(points) <= comparisons:
        return ids_within(origins, points, np.arange(len(points)), chords)
    found = np.zeros((len(origins), len(chords)), dtype=np.int64)
    for c, _, asked, begin, end in stretches_within(origins, points, chords, cell_comparisons):
        found[:, c] += np.bincount(asked, end - begin, len(origins)).astype(np.int64)
    return found


def id_pairs_within(origins: np.ndarray, points: np.ndarray, ids: np.ndarray, chord: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Origins and the ids with a point in their reach, pair by pair, from every distance; ids: numbers from 0, all in use."""
    if not len(points):
        return
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    step = max(1, BATCH // len(points))
    for i in range(0, len(origins), step):
        nearest = np.minimum.reduceat(_squared(origins[i : i + step].T[:, :, None], points.T[:, None]), starts, axis=1)
        asked, met = np.nonzero(nearest <= chord * chord)
        yield asked + i, met


class Totals:
    """Sums and bitwise ors, per origin, of the values of what lies in its reach."""

    def __init__(self, size: int, sums: Sequence[np.ndarray], flags: Sequence[np.ndarray]):
        self.values = sums, flags
        # Long doubles keep a difference of two running totals as exact as a plain sum.
        wide = [np.int64 if v.dtype.kind == "i" else np.longdouble for v in sums]
        self.sums, self.flags = [np.zeros(size, w) for w in wide], [np.zeros(size, np.int64) for _ in flags]

    def add(self, asked: np.ndarray, met: np.ndarray) -> None:
        """Take in single points."""
        for found, values in zip(self.sums, self.values[0]):
            np.add.at(found, asked, values[met])
        for found, values in zip(self.flags, self.values[1]):
            np.bitwise_or.at(found, asked, values[met])

    def add_within(self, origins: np.ndarray, points: np.ndarray, chord: float, cell_comparisons: int) -> None:
        """Take in all points within the chord, whole stretches at a time."""
        running = None
        for _, order, asked, begin, end in stretches_within(origins, points, [chord], cell_comparisons):
            if running is None:
                running = [np.concatenate([[0], np.cumsum(v[order], dtype=f.dtype)]) for f, v in zip(self.sums, self.values[0])]
                spans = [_spans(v[order]) for v in self.values[1]]
            some = end > begin
            asked, begin, end = asked[some], begin[some], end[some]
            for found, before in zip(self.sums, running):
                np.add.at(found, asked, before[end] - before[begin])
            level = np.frexp(end - begin)[1] - 1
            for found, table in zip(self.flags, spans):
                np.bitwise_or.at(found, asked, table[level, begin] | table[level, end - (1 << level)])


def _spans(values: np.ndarray) -> np.ndarray:
    """Bitwise or of the 1, 2, 4, ... values from each place on; two of these rows cover any stretch."""
    rows = [values]
    while 2 ** len(rows) <= len(values):
        half = 2 ** (len(rows) - 1)
        rows.append(np.concatenate([rows[-1][:-half] | rows[-1][half:], rows[-1][-half:]]))
    return np.stack(rows)
