-- Per facility id: region areas, residents and high-demand areas whose centroid is within 1609 m.
-- Expects views area_centroids, fitness_facilities and region_demand.
WITH reach AS (
    SELECT DISTINCT f.place_id, c.census_block_group
    FROM area_centroids c JOIN region_demand USING (census_block_group), fitness_facilities f
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
              pow(sin((radians(f.latitude) - radians(c.centroid_lat)) / 2), 2)
              + cos(radians(c.centroid_lat)) * cos(radians(f.latitude))
                * pow(sin((radians(f.longitude) - radians(c.centroid_lon)) / 2), 2)))) <= 1609
)
SELECT ids.place_id, count(r.census_block_group) AS areas_within,
       CAST(coalesce(sum(d.total_population), 0) AS BIGINT) AS population_within,
       count(*) FILTER (WHERE d.is_high_demand_area) AS high_demand_areas
FROM (SELECT DISTINCT place_id FROM fitness_facilities) ids
LEFT JOIN reach r USING (place_id)
LEFT JOIN region_demand d USING (census_block_group)
GROUP BY ids.place_id
