-- Labelled restaurants as of 2020-01-01 00:00 UTC.
WITH as_of AS (
  SELECT * FROM amenities
  WHERE "timestamp" <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, version, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon,
       coalesce(map_contains(tags, 'brand'), false) AS is_franchise
FROM as_of
WHERE amenity IN ('restaurant', 'fast_food')
