-- County scorecard of a mart. Expects view mart.
SELECT state, county, count(*) AS areas, CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population,
       count(*) FILTER (WHERE is_underserved) AS underserved_areas,
       CAST(coalesce(sum(total_population) FILTER (WHERE is_underserved), 0) AS BIGINT) AS underserved_population,
       count(*) FILTER (WHERE accessibility_rating = 'Very Poor') AS very_poor_areas,
       count(*) FILTER (WHERE opportunity_tier = 'High Opportunity') AS high_opportunity_areas,
       avg(distance_to_nearest_gym_miles) AS avg_nearest_miles
FROM mart GROUP BY ALL
