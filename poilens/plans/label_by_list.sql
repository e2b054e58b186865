-- Restaurants labelled by exact membership of the lower-cased name in the list.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), restaurants AS (
  SELECT node_id, version, "timestamp", lat, lon, amenity, tags,
         lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
)
SELECT node_id, name, lat, lon,
       name IS NOT NULL AND name IN (SELECT name FROM chain_names WHERE name IS NOT NULL) AS is_franchise
FROM restaurants
