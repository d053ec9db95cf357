-- One demographic row per age row: population, prime-age cohort, income, employment and cohort share.
SELECT a.census_block_group,
       a.B01001e1 AS total_population,
       coalesce(B01001e7, 0) + coalesce(B01001e8, 0) + coalesce(B01001e9, 0) + coalesce(B01001e10, 0)
       + coalesce(B01001e11, 0) + coalesce(B01001e12, 0) + coalesce(B01001e13, 0)
       + coalesce(B01001e31, 0) + coalesce(B01001e32, 0) + coalesce(B01001e33, 0) + coalesce(B01001e34, 0)
       + coalesce(B01001e35, 0) + coalesce(B01001e36, 0) + coalesce(B01001e37, 0) AS pop_age_18_54,
       i.B19013e1 AS median_household_income,
       l.B23025e3 AS employed_population,
       CASE WHEN a.B01001e1 > 0 THEN pop_age_18_54 / a.B01001e1 * 100 ELSE 0.0 END AS pct_prime_gym_age
FROM age_sex a
LEFT JOIN household_income i USING (census_block_group)
LEFT JOIN labor_force l USING (census_block_group)
