-- Periods in which each restaurant version held.
WITH changes AS (
  SELECT DISTINCT ON (node_id, version) node_id, version, version * 2 AS change, "timestamp" AS start,
         amenity IN ('restaurant', 'fast_food') AS is_restaurant, lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise, lat, lon
  FROM amenities
  UNION ALL
  SELECT DISTINCT node_id, version, version * 2 + 1, deleted_at, false, NULL, NULL, NULL, NULL FROM amenity_deletions
), ended AS (
  SELECT *, (SELECT min(b.start) FROM changes b WHERE b.node_id = a.node_id AND b.change > a.change) AS valid_to FROM changes a
)
SELECT node_id, version, name, is_franchise, lat, lon, start AS valid_from, valid_to
FROM ended WHERE is_restaurant AND (valid_to IS NULL OR start < valid_to)
