-- Open fitness places inside the box, with display name and facility type.
WITH staged AS (
    SELECT id AS place_id, names.primary AS place_name, names.common[1].primary AS common_name,
           categories.primary AS primary_category, basic_category, addresses[1].freeform AS address,
           phones[1] AS phone, websites[1] AS website, operating_status, confidence AS confidence_score,
           geometry AS geography, geometry.lon AS longitude, geometry.lat AS latitude
    FROM places
    WHERE geometry IS NOT NULL AND geometry.lon IS NOT NULL AND geometry.lat IS NOT NULL
      AND geometry.lon BETWEEN -122.52 AND -122.35 AND geometry.lat BETWEEN 37.70 AND 37.84
)
SELECT place_id, coalesce(common_name, place_name) AS display_name, basic_category, primary_category,
       address, phone, website, operating_status, confidence_score, geography, longitude, latitude,
       CASE lower(basic_category) WHEN 'gym' THEN 'Traditional Gym' WHEN 'fitness_studio' THEN 'Boutique Fitness'
            WHEN 'sport_fitness_facility' THEN 'Sports Facility' ELSE 'Other Fitness' END AS gym_type
FROM staged
WHERE (lower(basic_category) IN ('gym', 'fitness_studio', 'sport_fitness_facility')
       OR coalesce(contains(lower(primary_category), 'fitness'), false)
       OR coalesce(contains(lower(primary_category), 'gym'), false))
  AND (operating_status IS NULL OR lower(operating_status) <> 'closed')
