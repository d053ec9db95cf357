-- Hours since the newest value of each source time column, as of 2025-08-01 UTC, against 24 hours.
WITH latest AS (
    SELECT 'demographic_updates' AS table_name, 'updated_at' AS column_name, max(updated_at) AS latest FROM demographic_updates
    UNION ALL SELECT 'demographic_updates', 'ingested_at', max(ingested_at) FROM demographic_updates
    UNION ALL SELECT 'places', 'update_time', max(update_time) FROM places
    UNION ALL SELECT 'test_results', 'run_started_at', max(run_started_at) FROM test_results
)
SELECT table_name, column_name, latest,
       (epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00') - epoch_us(latest)) / 3600000000.0 AS hours_since,
       (epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00') - epoch_us(latest)) / 3600000000.0 > 24 AS is_stale
FROM latest
