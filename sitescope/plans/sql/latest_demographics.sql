-- One latest change per exact key text: greatest updated_at, then greatest change_id.
SELECT census_block_group, change_id, total_population, pop_age_18_54,
       median_household_income, employed_population, updated_at, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY census_block_group ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM demographic_updates
)
WHERE rn = 1
