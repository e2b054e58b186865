-- Current restaurants labelled by the presence of a brand tag key.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, lat, lon, "timestamp", amenity,
       lower(replace(name, 'İ', 'i' || chr(775))) AS name,
       coalesce(map_contains(tags, 'brand'), false) AS is_franchise
FROM current_rows
WHERE amenity IN ('restaurant', 'fast_food')
