-- Key values on more than one row of a source table, with the number of distinct whole rows.
SELECT 'block_groups' AS table_name, census_block_group AS key_value, count(*) AS occurrences, count(DISTINCT t) AS distinct_rows
FROM block_groups t WHERE census_block_group IS NOT NULL GROUP BY census_block_group HAVING count(*) > 1
UNION ALL
SELECT 'age_sex', census_block_group, count(*), count(DISTINCT t)
FROM age_sex t WHERE census_block_group IS NOT NULL GROUP BY census_block_group HAVING count(*) > 1
UNION ALL
SELECT 'household_income', census_block_group, count(*), count(DISTINCT t)
FROM household_income t WHERE census_block_group IS NOT NULL GROUP BY census_block_group HAVING count(*) > 1
UNION ALL
SELECT 'labor_force', census_block_group, count(*), count(DISTINCT t)
FROM labor_force t WHERE census_block_group IS NOT NULL GROUP BY census_block_group HAVING count(*) > 1
UNION ALL
SELECT 'area_exclusions', census_block_group, count(*), count(DISTINCT t)
FROM area_exclusions t WHERE census_block_group IS NOT NULL GROUP BY census_block_group HAVING count(*) > 1
UNION ALL
SELECT 'places', id, count(*), count(DISTINCT t)
FROM places t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'demographic_updates', CAST(change_id AS VARCHAR), count(*), count(DISTINCT t)
FROM demographic_updates t WHERE change_id IS NOT NULL GROUP BY change_id HAVING count(*) > 1
