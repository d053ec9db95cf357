-- The nearest facility row of every area, ties to the smaller place id, no distance cap.
-- Expects views area_centroids and nationwide_distances.
SELECT c.census_block_group, n.place_id, n.display_name, n.gym_type, n.d AS distance_meters
FROM area_centroids c
LEFT JOIN (
    SELECT census_block_group, place_id, display_name, gym_type, d,
           row_number() OVER (PARTITION BY census_block_group ORDER BY d, place_id, display_name, gym_type) AS rn
    FROM nationwide_distances
) n ON n.census_block_group = c.census_block_group AND n.rn = 1
