-- Daily delivered rows against the trailing seven days, zero days filled.
WITH c AS (
    SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS n FROM demographic_updates GROUP BY 1
),
spine AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c
),
s AS (SELECT spine.day, coalesce(c.n, 0) AS row_count FROM spine LEFT JOIN c USING (day)),
w AS (
    SELECT day, row_count,
           count(*) OVER win AS k, avg(row_count) OVER win AS m, stddev_samp(row_count) OVER win AS sd
    FROM s WINDOW win AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, row_count,
       CASE WHEN k = 7 THEN m END AS trailing_mean,
       CASE WHEN k = 7 THEN sd END AS trailing_stddev,
       coalesce(k = 7 AND abs(row_count - m) > 3 * sd, false) AS is_anomaly,
       CASE WHEN k = 7 AND abs(row_count - m) > 3 * sd THEN CASE WHEN row_count > m THEN 'spike' ELSE 'drop' END END AS direction
FROM w
