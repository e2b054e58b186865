-- Current amenities within 3 km of the top-scored listing.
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
)
SELECT * FROM near WHERE distance_km <= 3.0e0
