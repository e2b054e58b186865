-- Markers per zoom-15 map cell of 80 pixels, with size and mean position.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), anchor AS (
  SELECT * FROM homes WHERE score IS NOT NULL ORDER BY score DESC, listing_id LIMIT 1
), near AS (
  SELECT c.node_id, c.amenity, g.amenity_group, c.name, c.lat, c.lon,
         (12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(c.lat - a.latitude) / 2) * sin(radians(c.lat - a.latitude) / 2) + cos(radians(a.latitude)) * cos(radians(c.lat)) * sin(radians(c.lon - a.longitude) / 2) * sin(radians(c.lon - a.longitude) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(c.lat - a.latitude) / 2) * sin(radians(c.lat - a.latitude) / 2) + cos(radians(a.latitude)) * cos(radians(c.lat)) * sin(radians(c.lon - a.longitude) / 2) * sin(radians(c.lon - a.longitude) / 2)) END))) AS distance_km
  FROM cur c CROSS JOIN anchor a LEFT JOIN amenity_groups g ON c.amenity = g.amenity
), ranked AS (
  SELECT listing_id, CAST(row_number() OVER (ORDER BY score DESC, listing_id) AS BIGINT) AS rank,
         latitude, longitude, name
  FROM homes WHERE score IS NOT NULL
), markers AS (
  SELECT 'listing' AS kind, listing_id AS id, latitude AS lat, longitude AS lon,
         '#' || CAST(rank AS VARCHAR) || chr(10) || 'Name: ' || coalesce(name, '') AS caption,
         CASE WHEN rank = 1 THEN 'red' ELSE 'blue' END AS color
  FROM ranked
  UNION ALL
  SELECT 'amenity', node_id, lat, lon, '#' || coalesce(amenity_group, '') || chr(10) || 'Name: ' || coalesce(name, ''), CASE amenity_group WHEN 'sustenance' THEN 'green' WHEN 'transportation' THEN 'purple' WHEN 'parking' THEN 'orange' ELSE 'pink' END FROM near WHERE distance_km <= 3.0e0
), cells AS (
  SELECT lat, lon,
         CAST(floor(8388608.0 * (lon + 180.0) / 360.0 / 80) AS BIGINT) AS cx,
         CAST(floor(8388608.0 * (1.0 - asinh(tan(radians(greatest(least(lat, 85.0511e0), -85.0511e0)))) / pi()) / 2.0 / 80) AS BIGINT) AS cy
  FROM markers
)
SELECT CAST(15 AS INTEGER) AS zoom, cx, cy, count(*) AS size, avg(lat) AS lat, avg(lon) AS lon
FROM cells GROUP BY cx, cy
