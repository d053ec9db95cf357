-- Areas more than ten times their county's median area in square metres. Expects view area_centroids.
WITH sized AS (
    SELECT c.census_block_group, b.state, b.county,
           c.area_sq_deg * pow(pi() / 180 * 6371008.8, 2) * cos(radians(c.centroid_lat)) AS area_m2
    FROM area_centroids c
    JOIN (SELECT DISTINCT census_block_group, state, county FROM block_groups) b USING (census_block_group)
),
medians AS (SELECT state, county, median(area_m2) AS county_median_m2 FROM sized GROUP BY ALL)
SELECT s.state, s.county, s.census_block_group, s.area_m2, m.county_median_m2, s.area_m2 / m.county_median_m2 AS ratio
FROM sized s JOIN medians m USING (state, county)
WHERE s.area_m2 > 10 * m.county_median_m2
