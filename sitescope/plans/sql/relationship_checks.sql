-- Child key values with no boundary row, per child table.
WITH parents AS (SELECT DISTINCT census_block_group FROM block_groups),
children AS (
    SELECT 'age_sex' AS child_table, census_block_group FROM age_sex
    UNION ALL SELECT 'household_income', census_block_group FROM household_income
    UNION ALL SELECT 'labor_force', census_block_group FROM labor_force
    UNION ALL SELECT 'demographic_updates', census_block_group FROM demographic_updates
    UNION ALL SELECT 'area_exclusions', census_block_group FROM area_exclusions
)
SELECT child_table, census_block_group, count(*) AS child_rows
FROM children
WHERE census_block_group IS NOT NULL
  AND census_block_group NOT IN (SELECT census_block_group FROM parents WHERE census_block_group IS NOT NULL)
GROUP BY ALL
