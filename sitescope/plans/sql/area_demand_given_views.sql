-- The region's populated areas with demographics, demand score and high-demand flag.
-- Expects views staged_areas and staged_demographics.
SELECT a.census_block_group, a.state, a.county, a.geography, a.geometry_json, d.total_population, d.pop_age_18_54,
       d.pct_prime_gym_age, d.median_household_income, d.employed_population,
       CAST(4000 * coalesce(d.pop_age_18_54, 0) + 3 * coalesce(d.median_household_income, 0)
            + 3000 * coalesce(d.employed_population, 0) AS DOUBLE) / 10000.0 AS demand_score,
       coalesce(d.pop_age_18_54 > 500 AND d.median_household_income > 75000 AND d.employed_population > 300, false)
           AS is_high_demand_area
FROM staged_areas a JOIN staged_demographics d USING (census_block_group)
WHERE d.total_population > 0
