-- Branch counts under the combined label.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), restaurants AS (
  SELECT node_id, version, "timestamp", lat, lon, amenity, tags,
         lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
), overrides AS (
  SELECT name, is_franchise FROM name_overrides
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, is_franchise DESC) = 1
), marked AS (
  SELECT r.name, r.is_franchise AS tagged,
         r.name IN (SELECT name FROM chain_names WHERE name IS NOT NULL) AS listed,
         o.is_franchise AS override, o.name IS NOT NULL AS has_override
  FROM restaurants r LEFT JOIN overrides o ON r.name = o.name
  WHERE r.name IS NOT NULL
)
SELECT CASE WHEN has_override THEN override ELSE tagged OR listed END AS is_franchise,
       name, count(*) AS counts
FROM marked
GROUP BY 1, 2
