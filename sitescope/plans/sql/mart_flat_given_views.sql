-- A mart's flat columns by brute force: demand, facility counts within 804 and 1609 m,
-- nearest facility (ties to the smaller id) and verdicts. Expects views area_centroids,
-- staged_demographics, mart_areas (key, state, county) and mart_facilities.
WITH areas AS (SELECT * FROM mart_areas),
demand AS (
    SELECT a.census_block_group, a.state, a.county, d.total_population, d.pop_age_18_54, d.pct_prime_gym_age,
           d.median_household_income, d.employed_population,
           CAST(4000 * coalesce(d.pop_age_18_54, 0) + 3 * coalesce(d.median_household_income, 0)
                + 3000 * coalesce(d.employed_population, 0) AS DOUBLE) / 10000.0 AS demand_score,
           coalesce(d.pop_age_18_54 > 500 AND d.median_household_income > 75000 AND d.employed_population > 300, false)
               AS is_high_demand_area
    FROM areas a JOIN staged_demographics d USING (census_block_group)
    WHERE d.total_population > 0
),
dist AS (
    SELECT c.census_block_group, f.place_id, f.display_name, f.gym_type,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin((radians(f.latitude) - radians(c.centroid_lat)) / 2), 2)
               + cos(radians(c.centroid_lat)) * cos(radians(f.latitude))
                 * pow(sin((radians(f.longitude) - radians(c.centroid_lon)) / 2), 2)))) AS d
    FROM area_centroids c JOIN demand USING (census_block_group), mart_facilities f
),
per_id AS (SELECT census_block_group, place_id, min(d) AS d FROM dist GROUP BY ALL),
counts AS (
    SELECT census_block_group, count(*) FILTER (WHERE d <= 1609) AS outer_n, count(*) FILTER (WHERE d <= 804) AS inner_n
    FROM per_id GROUP BY ALL
),
nearest AS (
    SELECT * FROM (
        SELECT census_block_group, d, display_name, gym_type,
               row_number() OVER (PARTITION BY census_block_group ORDER BY d, place_id, display_name, gym_type) AS rn
        FROM dist
    ) WHERE rn = 1
),
m AS (
    SELECT demand.*, coalesce(counts.outer_n, 0) AS gyms_within_1_mile, coalesce(counts.inner_n, 0) AS gyms_within_half_mile,
           nearest.d AS distance_to_nearest_gym_meters, round(nearest.d * 0.000621371, 2) AS distance_to_nearest_gym_miles,
           nearest.display_name AS nearest_name, nearest.gym_type AS nearest_type
    FROM demand LEFT JOIN counts USING (census_block_group) LEFT JOIN nearest USING (census_block_group)
)
SELECT census_block_group, state, county, total_population, pop_age_18_54, pct_prime_gym_age,
       median_household_income, employed_population, demand_score, is_high_demand_area,
       gyms_within_1_mile, gyms_within_half_mile, distance_to_nearest_gym_meters, distance_to_nearest_gym_miles,
       nearest_name, nearest_type,
       CASE WHEN gyms_within_half_mile >= 3 THEN 'Excellent' WHEN gyms_within_half_mile >= 1 THEN 'Good'
            WHEN gyms_within_1_mile >= 2 THEN 'Fair' WHEN gyms_within_1_mile >= 1 THEN 'Poor' ELSE 'Very Poor' END
           AS accessibility_rating,
       is_high_demand_area AND gyms_within_half_mile = 0 AND gyms_within_1_mile <= 1 AS is_underserved,
       CASE WHEN is_high_demand_area AND gyms_within_half_mile = 0 THEN demand_score * 2.0
            WHEN gyms_within_1_mile <= 1 THEN demand_score * 1.5 ELSE demand_score * 1.0 END AS opportunity_score,
       CASE WHEN demand_score >= 450 AND gyms_within_half_mile <= 2 THEN 'High Opportunity'
            WHEN (demand_score >= 350 AND gyms_within_half_mile <= 5) OR (demand_score >= 550 AND gyms_within_half_mile <= 8)
                THEN 'Medium Opportunity'
            WHEN gyms_within_half_mile >= 15 THEN 'Saturated' ELSE 'Low Priority' END AS opportunity_tier
FROM m
