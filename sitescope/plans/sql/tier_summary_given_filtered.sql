-- Areas, residents and mean score (halves to even) per tier of the filtered view. Expects view filtered.
SELECT opportunity_tier, count(*) AS areas, CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population,
       round_even(avg(opportunity_score), 0) AS avg_score
FROM filtered GROUP BY ALL
