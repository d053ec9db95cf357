-- The region's populated areas with population and high-demand flag. Expects view staged_demographics.
SELECT a.census_block_group, d.total_population,
       coalesce(d.pop_age_18_54 > 500 AND d.median_household_income > 75000 AND d.employed_population > 300, false)
           AS is_high_demand_area
FROM (SELECT DISTINCT census_block_group FROM block_groups
      WHERE state = 'CA' AND county = 'San Francisco County') a
JOIN staged_demographics d USING (census_block_group)
WHERE d.total_population > 0
