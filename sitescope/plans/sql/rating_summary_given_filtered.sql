-- Areas and residents per accessibility rating of the filtered view. Expects view filtered.
SELECT accessibility_rating, count(*) AS areas, CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population
FROM filtered GROUP BY ALL
