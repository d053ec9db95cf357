-- Region area and facility-id pairs within 1609 m of the area centroid, by brute force.
-- Expects views area_centroids and fitness_facilities.
WITH demand AS (
    SELECT DISTINCT b.census_block_group
    FROM block_groups b JOIN age_sex a USING (census_block_group)
    WHERE b.state = 'CA' AND b.county = 'San Francisco County' AND a.B01001e1 > 0
),
pairs AS (
    SELECT c.census_block_group, f.place_id,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin((radians(f.latitude) - radians(c.centroid_lat)) / 2), 2)
               + cos(radians(c.centroid_lat)) * cos(radians(f.latitude))
                 * pow(sin((radians(f.longitude) - radians(c.centroid_lon)) / 2), 2)))) AS d
    FROM area_centroids c JOIN demand USING (census_block_group), fitness_facilities f
)
SELECT census_block_group, place_id, min(d) AS distance_meters
FROM pairs WHERE d <= 1609 GROUP BY ALL
