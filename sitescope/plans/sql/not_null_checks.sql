-- Rows and NULL rows of every top-level column of the eight source tables.
SELECT 'block_groups' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) - count("state") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'county' AS column_name, count(*) AS rows, count(*) - count("county") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'state_fips' AS column_name, count(*) AS rows, count(*) - count("state_fips") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'county_fips' AS column_name, count(*) AS rows, count(*) - count("county_fips") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'tract_code' AS column_name, count(*) AS rows, count(*) - count("tract_code") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'block_group' AS column_name, count(*) AS rows, count(*) - count("block_group") AS null_rows FROM block_groups
UNION ALL
SELECT 'block_groups' AS table_name, 'geometry' AS column_name, count(*) AS rows, count(*) - count("geometry") AS null_rows FROM block_groups
UNION ALL
SELECT 'age_sex' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e1' AS column_name, count(*) AS rows, count(*) - count("B01001e1") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e2' AS column_name, count(*) AS rows, count(*) - count("B01001e2") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e3' AS column_name, count(*) AS rows, count(*) - count("B01001e3") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e4' AS column_name, count(*) AS rows, count(*) - count("B01001e4") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e5' AS column_name, count(*) AS rows, count(*) - count("B01001e5") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e6' AS column_name, count(*) AS rows, count(*) - count("B01001e6") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e7' AS column_name, count(*) AS rows, count(*) - count("B01001e7") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e8' AS column_name, count(*) AS rows, count(*) - count("B01001e8") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e9' AS column_name, count(*) AS rows, count(*) - count("B01001e9") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e10' AS column_name, count(*) AS rows, count(*) - count("B01001e10") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e11' AS column_name, count(*) AS rows, count(*) - count("B01001e11") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e12' AS column_name, count(*) AS rows, count(*) - count("B01001e12") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e13' AS column_name, count(*) AS rows, count(*) - count("B01001e13") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e14' AS column_name, count(*) AS rows, count(*) - count("B01001e14") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e15' AS column_name, count(*) AS rows, count(*) - count("B01001e15") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e16' AS column_name, count(*) AS rows, count(*) - count("B01001e16") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e17' AS column_name, count(*) AS rows, count(*) - count("B01001e17") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e18' AS column_name, count(*) AS rows, count(*) - count("B01001e18") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e19' AS column_name, count(*) AS rows, count(*) - count("B01001e19") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e20' AS column_name, count(*) AS rows, count(*) - count("B01001e20") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e21' AS column_name, count(*) AS rows, count(*) - count("B01001e21") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e22' AS column_name, count(*) AS rows, count(*) - count("B01001e22") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e23' AS column_name, count(*) AS rows, count(*) - count("B01001e23") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e24' AS column_name, count(*) AS rows, count(*) - count("B01001e24") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e25' AS column_name, count(*) AS rows, count(*) - count("B01001e25") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e26' AS column_name, count(*) AS rows, count(*) - count("B01001e26") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e27' AS column_name, count(*) AS rows, count(*) - count("B01001e27") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e28' AS column_name, count(*) AS rows, count(*) - count("B01001e28") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e29' AS column_name, count(*) AS rows, count(*) - count("B01001e29") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e30' AS column_name, count(*) AS rows, count(*) - count("B01001e30") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e31' AS column_name, count(*) AS rows, count(*) - count("B01001e31") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e32' AS column_name, count(*) AS rows, count(*) - count("B01001e32") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e33' AS column_name, count(*) AS rows, count(*) - count("B01001e33") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e34' AS column_name, count(*) AS rows, count(*) - count("B01001e34") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e35' AS column_name, count(*) AS rows, count(*) - count("B01001e35") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e36' AS column_name, count(*) AS rows, count(*) - count("B01001e36") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e37' AS column_name, count(*) AS rows, count(*) - count("B01001e37") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e38' AS column_name, count(*) AS rows, count(*) - count("B01001e38") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e39' AS column_name, count(*) AS rows, count(*) - count("B01001e39") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e40' AS column_name, count(*) AS rows, count(*) - count("B01001e40") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e41' AS column_name, count(*) AS rows, count(*) - count("B01001e41") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e42' AS column_name, count(*) AS rows, count(*) - count("B01001e42") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e43' AS column_name, count(*) AS rows, count(*) - count("B01001e43") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e44' AS column_name, count(*) AS rows, count(*) - count("B01001e44") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e45' AS column_name, count(*) AS rows, count(*) - count("B01001e45") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e46' AS column_name, count(*) AS rows, count(*) - count("B01001e46") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e47' AS column_name, count(*) AS rows, count(*) - count("B01001e47") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e48' AS column_name, count(*) AS rows, count(*) - count("B01001e48") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001e49' AS column_name, count(*) AS rows, count(*) - count("B01001e49") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m1' AS column_name, count(*) AS rows, count(*) - count("B01001m1") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m2' AS column_name, count(*) AS rows, count(*) - count("B01001m2") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m3' AS column_name, count(*) AS rows, count(*) - count("B01001m3") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m4' AS column_name, count(*) AS rows, count(*) - count("B01001m4") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m5' AS column_name, count(*) AS rows, count(*) - count("B01001m5") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m6' AS column_name, count(*) AS rows, count(*) - count("B01001m6") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m7' AS column_name, count(*) AS rows, count(*) - count("B01001m7") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m8' AS column_name, count(*) AS rows, count(*) - count("B01001m8") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m9' AS column_name, count(*) AS rows, count(*) - count("B01001m9") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m10' AS column_name, count(*) AS rows, count(*) - count("B01001m10") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m11' AS column_name, count(*) AS rows, count(*) - count("B01001m11") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m12' AS column_name, count(*) AS rows, count(*) - count("B01001m12") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m13' AS column_name, count(*) AS rows, count(*) - count("B01001m13") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m14' AS column_name, count(*) AS rows, count(*) - count("B01001m14") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m15' AS column_name, count(*) AS rows, count(*) - count("B01001m15") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m16' AS column_name, count(*) AS rows, count(*) - count("B01001m16") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m17' AS column_name, count(*) AS rows, count(*) - count("B01001m17") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m18' AS column_name, count(*) AS rows, count(*) - count("B01001m18") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m19' AS column_name, count(*) AS rows, count(*) - count("B01001m19") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m20' AS column_name, count(*) AS rows, count(*) - count("B01001m20") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m21' AS column_name, count(*) AS rows, count(*) - count("B01001m21") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m22' AS column_name, count(*) AS rows, count(*) - count("B01001m22") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m23' AS column_name, count(*) AS rows, count(*) - count("B01001m23") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m24' AS column_name, count(*) AS rows, count(*) - count("B01001m24") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m25' AS column_name, count(*) AS rows, count(*) - count("B01001m25") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m26' AS column_name, count(*) AS rows, count(*) - count("B01001m26") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m27' AS column_name, count(*) AS rows, count(*) - count("B01001m27") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m28' AS column_name, count(*) AS rows, count(*) - count("B01001m28") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m29' AS column_name, count(*) AS rows, count(*) - count("B01001m29") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m30' AS column_name, count(*) AS rows, count(*) - count("B01001m30") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m31' AS column_name, count(*) AS rows, count(*) - count("B01001m31") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m32' AS column_name, count(*) AS rows, count(*) - count("B01001m32") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m33' AS column_name, count(*) AS rows, count(*) - count("B01001m33") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m34' AS column_name, count(*) AS rows, count(*) - count("B01001m34") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m35' AS column_name, count(*) AS rows, count(*) - count("B01001m35") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m36' AS column_name, count(*) AS rows, count(*) - count("B01001m36") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m37' AS column_name, count(*) AS rows, count(*) - count("B01001m37") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m38' AS column_name, count(*) AS rows, count(*) - count("B01001m38") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m39' AS column_name, count(*) AS rows, count(*) - count("B01001m39") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m40' AS column_name, count(*) AS rows, count(*) - count("B01001m40") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m41' AS column_name, count(*) AS rows, count(*) - count("B01001m41") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m42' AS column_name, count(*) AS rows, count(*) - count("B01001m42") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m43' AS column_name, count(*) AS rows, count(*) - count("B01001m43") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m44' AS column_name, count(*) AS rows, count(*) - count("B01001m44") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m45' AS column_name, count(*) AS rows, count(*) - count("B01001m45") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m46' AS column_name, count(*) AS rows, count(*) - count("B01001m46") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m47' AS column_name, count(*) AS rows, count(*) - count("B01001m47") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m48' AS column_name, count(*) AS rows, count(*) - count("B01001m48") AS null_rows FROM age_sex
UNION ALL
SELECT 'age_sex' AS table_name, 'B01001m49' AS column_name, count(*) AS rows, count(*) - count("B01001m49") AS null_rows FROM age_sex
UNION ALL
SELECT 'household_income' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM household_income
UNION ALL
SELECT 'household_income' AS table_name, 'B19013e1' AS column_name, count(*) AS rows, count(*) - count("B19013e1") AS null_rows FROM household_income
UNION ALL
SELECT 'household_income' AS table_name, 'B19013m1' AS column_name, count(*) AS rows, count(*) - count("B19013m1") AS null_rows FROM household_income
UNION ALL
SELECT 'labor_force' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e1' AS column_name, count(*) AS rows, count(*) - count("B23025e1") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e2' AS column_name, count(*) AS rows, count(*) - count("B23025e2") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e3' AS column_name, count(*) AS rows, count(*) - count("B23025e3") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e4' AS column_name, count(*) AS rows, count(*) - count("B23025e4") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e5' AS column_name, count(*) AS rows, count(*) - count("B23025e5") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e6' AS column_name, count(*) AS rows, count(*) - count("B23025e6") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025e7' AS column_name, count(*) AS rows, count(*) - count("B23025e7") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m1' AS column_name, count(*) AS rows, count(*) - count("B23025m1") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m2' AS column_name, count(*) AS rows, count(*) - count("B23025m2") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m3' AS column_name, count(*) AS rows, count(*) - count("B23025m3") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m4' AS column_name, count(*) AS rows, count(*) - count("B23025m4") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m5' AS column_name, count(*) AS rows, count(*) - count("B23025m5") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m6' AS column_name, count(*) AS rows, count(*) - count("B23025m6") AS null_rows FROM labor_force
UNION ALL
SELECT 'labor_force' AS table_name, 'B23025m7' AS column_name, count(*) AS rows, count(*) - count("B23025m7") AS null_rows FROM labor_force
UNION ALL
SELECT 'places' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count("id") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'geometry' AS column_name, count(*) AS rows, count(*) - count("geometry") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'names' AS column_name, count(*) AS rows, count(*) - count("names") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'categories' AS column_name, count(*) AS rows, count(*) - count("categories") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'basic_category' AS column_name, count(*) AS rows, count(*) - count("basic_category") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'addresses' AS column_name, count(*) AS rows, count(*) - count("addresses") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'phones' AS column_name, count(*) AS rows, count(*) - count("phones") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'websites' AS column_name, count(*) AS rows, count(*) - count("websites") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'operating_status' AS column_name, count(*) AS rows, count(*) - count("operating_status") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'confidence' AS column_name, count(*) AS rows, count(*) - count("confidence") AS null_rows FROM places
UNION ALL
SELECT 'places' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(*) - count("update_time") AS null_rows FROM places
UNION ALL
SELECT 'demographic_updates' AS table_name, 'change_id' AS column_name, count(*) AS rows, count(*) - count("change_id") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'total_population' AS column_name, count(*) AS rows, count(*) - count("total_population") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'pop_age_18_54' AS column_name, count(*) AS rows, count(*) - count("pop_age_18_54") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'median_household_income' AS column_name, count(*) AS rows, count(*) - count("median_household_income") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'employed_population' AS column_name, count(*) AS rows, count(*) - count("employed_population") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count("ingested_at") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'demographic_updates' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) - count("source_file") AS null_rows FROM demographic_updates
UNION ALL
SELECT 'test_results' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) - count("run_id") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'run_started_at' AS column_name, count(*) AS rows, count(*) - count("run_started_at") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'target' AS column_name, count(*) AS rows, count(*) - count("target") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'model' AS column_name, count(*) AS rows, count(*) - count("model") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'column_name' AS column_name, count(*) AS rows, count(*) - count("column_name") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'test_name' AS column_name, count(*) AS rows, count(*) - count("test_name") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'failures' AS column_name, count(*) AS rows, count(*) - count("failures") AS null_rows FROM test_results
UNION ALL
SELECT 'test_results' AS table_name, 'execution_time' AS column_name, count(*) AS rows, count(*) - count("execution_time") AS null_rows FROM test_results
UNION ALL
SELECT 'area_exclusions' AS table_name, 'census_block_group' AS column_name, count(*) AS rows, count(*) - count("census_block_group") AS null_rows FROM area_exclusions
UNION ALL
SELECT 'area_exclusions' AS table_name, 'reason' AS column_name, count(*) AS rows, count(*) - count("reason") AS null_rows FROM area_exclusions
UNION ALL
SELECT 'area_exclusions' AS table_name, 'added_at' AS column_name, count(*) AS rows, count(*) - count("added_at") AS null_rows FROM area_exclusions
