-- Headline numbers of the filtered view against the whole mart. Expects views filtered and mart.
SELECT count(*) AS areas, count(*) - (SELECT count(*) FROM mart) AS areas_delta,
       CAST(coalesce(sum(total_population), 0) AS BIGINT) AS total_population,
       avg(gyms_within_half_mile) AS avg_gyms_half_mile,
       count(*) FILTER (WHERE is_underserved) AS underserved_areas
FROM filtered
