-- Branches of 'maple griddle': brand-tagged and an exact lower-cased name match.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, lat, lon, "timestamp"
FROM current_rows
WHERE amenity IN ('restaurant', 'fast_food')
  AND coalesce(map_contains(tags, 'brand'), false)
  AND lower(replace(name, 'İ', 'i' || chr(775))) = 'maple griddle'
