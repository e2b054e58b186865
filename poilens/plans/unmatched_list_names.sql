-- Distinct list names equal to no current restaurant's lower-cased name.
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
SELECT DISTINCT name FROM chain_names
WHERE name IS NOT NULL
  AND name NOT IN (SELECT name FROM restaurants WHERE name IS NOT NULL)
