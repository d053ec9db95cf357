-- Exact distinct place ids per lower-cased basic category, the figure the approximate job estimates.
SELECT lower(basic_category) AS basic_category, count(DISTINCT id) AS approx_places FROM places GROUP BY 1
