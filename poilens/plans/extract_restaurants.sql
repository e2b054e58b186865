-- Current restaurant and fast-food rows with lower-cased names.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, version, "timestamp", lat, lon, amenity,
       lower(replace(name, 'İ', 'i' || chr(775))) AS name, tags
FROM current_rows
WHERE amenity IN ('restaurant', 'fast_food')
