-- Non-NULL values outside the accepted lists of categorical source columns.
SELECT 'places' AS table_name, 'operating_status' AS column_name, operating_status AS value, count(*) AS rows
FROM places WHERE operating_status NOT IN ('open', 'closed', 'permanently_closed', 'temporarily_closed') GROUP BY ALL
UNION ALL
SELECT 'test_results', 'status', status, count(*) FROM test_results
WHERE status NOT IN ('pass', 'fail', 'warn', 'error') GROUP BY ALL
UNION ALL
SELECT 'test_results', 'test_name', test_name, count(*) FROM test_results
WHERE test_name NOT IN ('not_null', 'unique', 'accepted_values') GROUP BY ALL
UNION ALL
SELECT 'test_results', 'target', target, count(*) FROM test_results
WHERE target NOT IN ('prod', 'ci', 'dev') GROUP BY ALL
