-- Residents and areas by the type of their nearest facility. Expects view mart.
SELECT nearest_type AS gym_type, count(*) AS areas, CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population,
       avg(distance_to_nearest_gym_meters) AS avg_distance_meters, count(*) FILTER (WHERE is_underserved) AS underserved_areas
FROM mart WHERE nearest_type IS NOT NULL GROUP BY ALL
