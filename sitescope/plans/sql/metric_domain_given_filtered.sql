-- Colour-scale bounds per metric over the filtered view: score 5th and 95th percentiles (linear
-- interpolation), the other metrics 0 to their maximum. Expects view filtered.
SELECT 'opportunity_score' AS metric, quantile_cont(opportunity_score, 0.05) AS vmin,
       quantile_cont(opportunity_score, 0.95) AS vmax FROM filtered
UNION ALL
SELECT 'gyms_within_half_mile', CASE WHEN max(gyms_within_half_mile) IS NOT NULL THEN 0.0 END,
       CAST(max(gyms_within_half_mile) AS DOUBLE) FROM filtered
UNION ALL
SELECT 'distance_to_nearest_gym_miles', CASE WHEN max(distance_to_nearest_gym_miles) IS NOT NULL THEN 0.0 END,
       max(distance_to_nearest_gym_miles) FROM filtered
