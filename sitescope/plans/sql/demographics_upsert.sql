-- Incremental load as batches in file-name order: a batch contributes its rows newer than every
-- earlier batch's newest row (the target's latest before it), and per key the newest taken row wins.
WITH per_batch AS (
    SELECT source_file, max(updated_at) AS bmax FROM demographic_updates GROUP BY source_file
),
bounds AS (
    SELECT source_file,
           max(bmax) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM per_batch
),
taken AS (
    SELECT u.* FROM demographic_updates u JOIN bounds USING (source_file)
    WHERE m IS NULL OR u.updated_at > m
)
SELECT census_block_group, change_id, total_population, pop_age_18_54, median_household_income,
       employed_population, updated_at, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY census_block_group ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM taken
)
WHERE rn = 1
