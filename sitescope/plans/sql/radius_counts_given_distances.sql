-- Distinct facility ids within 402, 804, 1609 and 3218 m of every area, zeros included.
-- Expects views area_centroids and nationwide_distances.
WITH per_id AS (SELECT census_block_group, place_id, min(d) AS d FROM nationwide_distances GROUP BY ALL),
radii AS (SELECT unnest([402, 804, 1609, 3218]) AS radius_meters)
SELECT c.census_block_group, CAST(r.radius_meters AS INTEGER) AS radius_meters,
       count(p.place_id) AS facilities
FROM area_centroids c CROSS JOIN radii r
LEFT JOIN per_id p ON p.census_block_group = c.census_block_group AND p.d <= r.radius_meters
GROUP BY ALL
