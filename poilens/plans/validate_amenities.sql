-- Every record breaking a rule, with the first rule it breaks.
WITH checked AS (
  SELECT node_id, version, lat, lon,
         CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing_coordinates'
              WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'coordinates_out_of_range'
              WHEN lat = 0 AND lon = 0 THEN 'null_island'
              WHEN tags IS NULL THEN 'missing_tags' END AS rule
  FROM amenities
)
SELECT * FROM checked WHERE rule IS NOT NULL
