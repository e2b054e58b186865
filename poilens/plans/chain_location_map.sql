-- Branches of 'maple griddle' inside the study box, edges included.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon
FROM current_rows
WHERE amenity IN ('restaurant', 'fast_food')
  AND coalesce(map_contains(tags, 'brand'), false)
  AND lower(replace(name, 'İ', 'i' || chr(775))) = 'maple griddle'
  AND NOT isnan(lat) AND NOT isnan(lon)
  AND lon BETWEEN -123.3e0 AND -122.0e0 AND lat BETWEEN 49.0e0 AND 49.38e0
