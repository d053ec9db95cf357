-- The dashboard's default filter over the mart: tiers present, any population, distance up to the
-- mart's largest, listed areas excluded. Expects view mart.
SELECT * FROM mart
WHERE opportunity_tier IN (SELECT opportunity_tier FROM mart WHERE opportunity_tier IS NOT NULL)
  AND total_population >= 0
  AND distance_to_nearest_gym_miles <= (SELECT max(distance_to_nearest_gym_miles) FROM mart)
  AND census_block_group NOT IN (SELECT census_block_group FROM area_exclusions WHERE census_block_group IS NOT NULL)
