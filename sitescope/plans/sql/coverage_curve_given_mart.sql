-- Share of residents whose nearest facility is within each distance. Expects view mart.
SELECT CAST(r AS INTEGER) AS distance_meters,
       count(*) FILTER (WHERE distance_to_nearest_gym_meters <= r) AS areas,
       CAST(coalesce(sum(total_population) FILTER (WHERE distance_to_nearest_gym_meters <= r), 0) AS BIGINT) AS population,
       coalesce(sum(total_population) FILTER (WHERE distance_to_nearest_gym_meters <= r), 0)
           / (SELECT sum(total_population) FROM mart) AS population_share
FROM mart, (SELECT unnest([402, 804, 1609, 3218]) AS r)
GROUP BY r
