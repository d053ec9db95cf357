-- Every area centroid against every facility row anywhere, by brute force.
-- Expects views area_centroids and all_facilities; used by the nationwide checks.
SELECT c.census_block_group, f.place_id, f.display_name, f.gym_type,
       2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(f.latitude) - radians(c.centroid_lat)) / 2), 2)
           + cos(radians(c.centroid_lat)) * cos(radians(f.latitude))
             * pow(sin((radians(f.longitude) - radians(c.centroid_lon)) / 2), 2)))) AS d
FROM area_centroids c, all_facilities f
