-- The five nearest distinct facility ids of every area, ranked by distance then id.
-- Expects view nationwide_distances.
SELECT census_block_group, CAST(rank AS INTEGER) AS rank, place_id, d AS distance_meters
FROM (
    SELECT census_block_group, place_id, d,
           row_number() OVER (PARTITION BY census_block_group ORDER BY d, place_id) AS rank
    FROM (SELECT census_block_group, place_id, min(d) AS d FROM nationwide_distances GROUP BY ALL)
)
WHERE rank <= 5
