-- Mean and largest distance to the nearest other restaurant of the same class.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), rest AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM cur WHERE amenity IN ('restaurant', 'fast_food')
), nn AS (
  SELECT a.node_id, a.is_franchise, min((12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2)) END)))) AS d
  FROM rest a JOIN rest b ON a.is_franchise = b.is_franchise AND a.node_id <> b.node_id
  GROUP BY a.node_id, a.is_franchise
)
SELECT is_franchise, count(*) AS points, avg(d) AS mean_nn_km, max(d) AS max_nn_km
FROM nn GROUP BY is_franchise
