"""The gain curve against a plain greedy loop per county."""

from __future__ import annotations

import math
import random

from sitescope.plans.site_gain import site_gain_curve


def metres(a, b):
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def plain_loop(rows, radius):
    out = []
    for county in sorted({r[0][:5] for r in rows}):
        own = [r for r in rows if r[0][:5] == county]
        left = {r[0]: r for r in own if r[4]}
        total, covered, sites = sum(r[3] for r in left.values()), 0, 0
        while left:
            reach = {r[0]: [t for t, other in left.items() if metres(r[1:3], other[1:3]) <= radius] for r in own}
            site = min(reach, key=lambda s: (-sum(left[t][3] for t in reach[s]), s))
            gain = sum(left[t][3] for t in reach[site])
            for t in reach[site]:
                del left[t]
            covered, sites = covered + gain, sites + 1
            out.append((county, sites, site, gain, covered, covered / total))
    return out


def test_equals_plain_greedy_loop(spark):
    pick = random.Random(3)
    rows = []
    for county, n in (("06075", 150), ("06001", 40), ("36061", 12), ("01001", 1), ("02002", 3)):
        for i in range(n):
            # Counties 06075 and 06001 lie on top of each other; few population values give many ties.
            rows.append((f"{county}{i:07d}", -122 + pick.uniform(0, 0.12), 37.7 + pick.uniform(0, 0.1), pick.choice([500, 1000, 1500]), county != "02002" and pick.random() < 0.6 or n == 1))
    schema = "census_block_group string, centroid_lon double, centroid_lat double, total_population bigint, is_underserved boolean"
    found = site_gain_curve(spark.createDataFrame(rows, schema), 1609.0)
    assert sorted(map(tuple, found.collect())) == plain_loop(rows, 1609.0)


def test_nothing_underserved(spark):
    schema = "census_block_group string, centroid_lon double, centroid_lat double, total_population bigint, is_underserved boolean"
    assert site_gain_curve(spark.createDataFrame([("060750000001", 1.0, 1.0, 5, False)], schema), 1609.0).collect() == []
