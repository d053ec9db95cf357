-- Latest status, outcome counts and current failing streak of every data test.
WITH t AS (SELECT DISTINCT * FROM test_results),
o AS (
    SELECT *, row_number() OVER (
        PARTITION BY target, model, column_name, test_name ORDER BY run_started_at DESC, run_id DESC) AS r
    FROM t
)
SELECT target, model, column_name, test_name,
       max(run_id) FILTER (WHERE r = 1) AS last_run_id,
       max(run_started_at) FILTER (WHERE r = 1) AS last_run_at,
       max(status) FILTER (WHERE r = 1) AS last_status,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'fail') AS fails,
       count(*) FILTER (WHERE status = 'error') AS errors,
       coalesce(min(r) FILTER (WHERE status = 'pass') - 1, count(*)) AS fail_streak
FROM o GROUP BY ALL
