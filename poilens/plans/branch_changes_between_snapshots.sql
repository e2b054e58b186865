-- Branches per chain name on 2020-01-01 and on 2025-01-01.
WITH changes AS (
  SELECT DISTINCT ON (node_id, version) node_id, version, version * 2 AS change, "timestamp" AS start,
         amenity IN ('restaurant', 'fast_food') AS is_restaurant, lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise, lat, lon
  FROM amenities
  UNION ALL
  SELECT DISTINCT node_id, version, version * 2 + 1, deleted_at, false, NULL, NULL, NULL, NULL FROM amenity_deletions
), old AS (
  SELECT node_id, s.name AS name, s.lat AS lat, s.lon AS lon FROM (
    SELECT node_id, arg_max({'r': is_restaurant, 'f': is_franchise, 'name': name, 'lat': lat, 'lon': lon}, change) AS s
    FROM changes WHERE start <= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY node_id
  ) WHERE s.r AND s.f AND s.name IS NOT NULL
), new AS (
  SELECT node_id, s.name AS name, s.lat AS lat, s.lon AS lon FROM (
    SELECT node_id, arg_max({'r': is_restaurant, 'f': is_franchise, 'name': name, 'lat': lat, 'lon': lon}, change) AS s
    FROM changes WHERE start <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY node_id
  ) WHERE s.r AND s.f AND s.name IS NOT NULL
), paired AS (
  SELECT coalesce(o.name, n.name) AS name, o.node_id IS NOT NULL AS was, n.node_id IS NOT NULL AS stays,
         (o.lat <> n.lat OR o.lon <> n.lon) AND o.lat IS NOT NULL AND o.lon IS NOT NULL AND NOT isnan(o.lat) AND NOT isnan(o.lon) AND o.lat BETWEEN -90 AND 90 AND o.lon BETWEEN -180 AND 180
         AND n.lat IS NOT NULL AND n.lon IS NOT NULL AND NOT isnan(n.lat) AND NOT isnan(n.lon) AND n.lat BETWEEN -90 AND 90 AND n.lon BETWEEN -180 AND 180 AS moved
  FROM old o FULL JOIN new n ON o.node_id = n.node_id AND o.name = n.name
)
SELECT name, count(*) FILTER (WHERE was) AS branches_before, count(*) FILTER (WHERE stays) AS branches_after,
       count(*) FILTER (WHERE NOT was) AS opened, count(*) FILTER (WHERE NOT stays) AS closed,
       count(*) FILTER (WHERE was AND stays AND moved) AS moved
FROM paired GROUP BY name
