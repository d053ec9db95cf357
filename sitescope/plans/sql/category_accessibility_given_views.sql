-- Eat-and-drink places (open, in the box) within 804 and 1609 m of each region area, and the nearest.
-- Expects views area_centroids, staged_places and region_demand.
WITH places_of AS (
    SELECT place_id, longitude, latitude FROM staged_places
    WHERE lower(basic_category) = 'eat_and_drink' AND (operating_status IS NULL OR lower(operating_status) <> 'closed')
),
per_id AS (
    SELECT c.census_block_group, p.place_id,
           min(2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin((radians(p.latitude) - radians(c.centroid_lat)) / 2), 2)
               + cos(radians(c.centroid_lat)) * cos(radians(p.latitude))
                 * pow(sin((radians(p.longitude) - radians(c.centroid_lon)) / 2), 2))))) AS d
    FROM area_centroids c JOIN region_demand USING (census_block_group), places_of p
    GROUP BY ALL
)
SELECT r.census_block_group, 'eat_and_drink' AS category,
       count(*) FILTER (WHERE d <= 804) AS within_half_mile,
       count(*) FILTER (WHERE d <= 1609) AS within_1_mile,
       min(d) AS nearest_meters
FROM region_demand r LEFT JOIN per_id USING (census_block_group)
GROUP BY r.census_block_group
