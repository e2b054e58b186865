-- Locations of every override name, and those whose label it changes.
WITH current_rows AS (
  SELECT * FROM amenities QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), rest AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon, coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows WHERE amenity IN ('restaurant', 'fast_food')
), in_force AS (
  SELECT name, bool_or(is_franchise) AS is_franchise FROM name_overrides o
  WHERE changed_at = (SELECT max(changed_at) FROM name_overrides p WHERE p.name = o.name) GROUP BY name
)
SELECT o.name, o.is_franchise, count(r.node_id) AS locations,
       count(r.node_id) FILTER (WHERE o.is_franchise <> (r.is_franchise OR EXISTS (FROM chain_names c WHERE c.name = o.name))) AS changed
FROM in_force o LEFT JOIN rest r ON r.name = o.name GROUP BY o.name, o.is_franchise
