-- Daily pass rate and failing rows per target and model, with the change from the previous day.
WITH t AS (SELECT DISTINCT * FROM test_results),
daily AS (
    SELECT CAST(timezone('UTC', run_started_at) AS DATE) AS day, target, model,
           count(DISTINCT run_id) AS runs,
           count(*) AS tests,
           count(*) FILTER (WHERE status = 'pass') AS passed,
           coalesce(sum(failures) FILTER (WHERE status IN ('fail', 'warn')), 0) AS failed_rows
    FROM t GROUP BY ALL
)
SELECT day, target, model, runs, tests, passed, passed / tests AS pass_rate, failed_rows,
       passed / tests - lag(passed / tests) OVER (PARTITION BY target, model ORDER BY day) AS pass_rate_change
FROM daily
