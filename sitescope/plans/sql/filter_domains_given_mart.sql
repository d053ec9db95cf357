-- Filter-control ranges of the unfiltered mart: sorted tiers, largest population, largest distance.
-- Expects view mart.
SELECT list_sort(list(DISTINCT opportunity_tier) FILTER (WHERE opportunity_tier IS NOT NULL)) AS tiers,
       max(total_population) AS max_population, max(distance_to_nearest_gym_miles) AS max_miles
FROM mart
