-- Planar area-weighted centroid of every valid boundary: first rings add area, holes subtract it.
WITH bg AS (
    SELECT DISTINCT census_block_group, geometry FROM block_groups
),
wellformed AS (
    SELECT census_block_group, CASE WHEN json_valid(geometry) THEN geometry END AS gj
    FROM bg
    WHERE geometry IS NOT NULL AND trim(geometry) <> ''
),
typed AS (
    SELECT census_block_group,
           CASE WHEN json_type(gj) = 'OBJECT' THEN json_extract_string(gj, '$.type') END AS kind,
           CASE WHEN json_type(gj) = 'OBJECT' THEN json_extract(gj, '$.coordinates') END AS coords
    FROM wellformed
),
parts AS (
    SELECT census_block_group,
           CASE kind WHEN 'Polygon' THEN [TRY_CAST(coords AS DOUBLE[][][])]
                     WHEN 'MultiPolygon' THEN TRY_CAST(coords AS DOUBLE[][][][]) END AS g
    FROM typed
),
valid AS (
    SELECT census_block_group, g FROM parts
    WHERE g IS NOT NULL AND NOT list_contains(list_transform(g, lambda p: p IS NULL), true)
      AND list_bool_and(list_transform(g, lambda p: len(p) > 0
            AND list_bool_and(list_transform(p, lambda r: len(r) >= 4 AND r[1] = r[-1]))))
      AND list_bool_and(list_transform(flatten(flatten(g)), lambda q: len(q) = 2
            AND q[1] BETWEEN -180 AND 180 AND q[2] BETWEEN -90 AND 90))
),
rings AS (
    SELECT census_block_group, g, g[1][1][1][1] AS x0, g[1][1][1][2] AS y0,
           flatten(list_transform(g, lambda p: list_transform(range(1, len(p) + 1),
               lambda j: {'s': CASE WHEN j = 1 THEN 1.0 ELSE -1.0 END, 'r': p[j]}))) AS rs
    FROM valid
),
sums AS (
    SELECT census_block_group, g, x0, y0,
           list_transform(rs, lambda e: {
               's': e.s,
               'a2': list_sum(list_transform(range(1, len(e.r)), lambda i:
                   (e.r[i][1] - x0) * (e.r[i + 1][2] - y0) - (e.r[i + 1][1] - x0) * (e.r[i][2] - y0))),
               'cx': list_sum(list_transform(range(1, len(e.r)), lambda i:
                   (e.r[i][1] + e.r[i + 1][1] - 2 * x0)
                   * ((e.r[i][1] - x0) * (e.r[i + 1][2] - y0) - (e.r[i + 1][1] - x0) * (e.r[i][2] - y0)))),
               'cy': list_sum(list_transform(range(1, len(e.r)), lambda i:
                   (e.r[i][2] + e.r[i + 1][2] - 2 * y0)
                   * ((e.r[i][1] - x0) * (e.r[i + 1][2] - y0) - (e.r[i + 1][1] - x0) * (e.r[i][2] - y0))))
           }) AS t
    FROM rings
),
totals AS (
    SELECT census_block_group, g, x0, y0,
           coalesce(list_sum(list_transform(t, lambda e: e.s * abs(e.a2) / 2)), 0) AS w,
           coalesce(list_sum(list_transform(t, lambda e: e.s * sign(e.a2) * e.cx / 6)), 0) AS mx,
           coalesce(list_sum(list_transform(t, lambda e: e.s * sign(e.a2) * e.cy / 6)), 0) AS my,
           flatten(list_transform(g, lambda p: p[1][1:len(p[1]) - 1])) AS firsts
    FROM sums
)
SELECT census_block_group,
       CASE WHEN w <> 0 THEN x0 + mx / w ELSE list_avg(list_transform(firsts, lambda q: q[1])) END AS centroid_lon,
       CASE WHEN w <> 0 THEN y0 + my / w ELSE list_avg(list_transform(firsts, lambda q: q[2])) END AS centroid_lat,
       w AS area_sq_deg
FROM totals
