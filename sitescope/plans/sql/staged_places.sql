-- Flat places inside the region's box (both ends included), repeated rows kept.
SELECT id AS place_id, geometry AS geography, names.primary AS place_name, names.common[1].primary AS common_name,
       categories.primary AS primary_category, basic_category, addresses[1].freeform AS address,
       phones[1] AS phone, websites[1] AS website, operating_status, confidence AS confidence_score,
       geometry.lon AS longitude, geometry.lat AS latitude
FROM places
WHERE geometry IS NOT NULL AND geometry.lon IS NOT NULL AND geometry.lat IS NOT NULL
  AND geometry.lon BETWEEN -122.52 AND -122.35 AND geometry.lat BETWEEN 37.70 AND 37.84
