-- Tier summary of one refresh's filter: High and Medium Opportunity, population at least 1000,
-- rounded distance at most 1.0 mile, listed areas excluded. Expects view mart.
SELECT opportunity_tier, count(*) AS areas, CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population,
       round_even(avg(opportunity_score), 0) AS avg_score
FROM mart
WHERE opportunity_tier IN ('High Opportunity', 'Medium Opportunity')
  AND total_population >= 1000
  AND distance_to_nearest_gym_miles <= 1.0
  AND census_block_group NOT IN (SELECT census_block_group FROM area_exclusions WHERE census_block_group IS NOT NULL)
GROUP BY ALL
