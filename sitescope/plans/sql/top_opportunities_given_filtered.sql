-- The ten best filtered areas by score, ties to the smaller key. Expects view filtered.
SELECT census_block_group, total_population, median_household_income, gyms_within_half_mile,
       distance_to_nearest_gym_miles, opportunity_tier, opportunity_score
FROM filtered ORDER BY opportunity_score DESC, census_block_group LIMIT 10
