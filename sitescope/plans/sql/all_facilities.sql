-- Open fitness places anywhere (no box), with display name and facility type.
SELECT id AS place_id, coalesce(names.common[1].primary, names.primary) AS display_name,
       CASE lower(basic_category) WHEN 'gym' THEN 'Traditional Gym' WHEN 'fitness_studio' THEN 'Boutique Fitness'
            WHEN 'sport_fitness_facility' THEN 'Sports Facility' ELSE 'Other Fitness' END AS gym_type,
       geometry.lon AS longitude, geometry.lat AS latitude
FROM places
WHERE geometry IS NOT NULL AND geometry.lon IS NOT NULL AND geometry.lat IS NOT NULL
  AND (lower(basic_category) IN ('gym', 'fitness_studio', 'sport_fitness_facility')
       OR coalesce(contains(lower(categories.primary), 'fitness'), false)
       OR coalesce(contains(lower(categories.primary), 'gym'), false))
  AND (operating_status IS NULL OR lower(operating_status) <> 'closed')
