-- Daily execution time of the data tests per target and model.
WITH t AS (SELECT DISTINCT * FROM test_results)
SELECT CAST(timezone('UTC', run_started_at) AS DATE) AS day, target, model,
       count(DISTINCT run_id) AS runs,
       sum(execution_time) AS total_seconds,
       sum(execution_time) / count(DISTINCT run_id) AS seconds_per_run,
       max(execution_time) AS max_seconds
FROM t GROUP BY ALL
