-- Amenities of four groups within 200 m of every listing.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), grouped AS (
  SELECT c.*, g.amenity_group FROM cur c JOIN amenity_groups g ON c.amenity = g.amenity
  WHERE g.amenity_group IN ('sustenance', 'transportation', 'parking', 'tourism')
), pairs AS (
  SELECT h.listing_id, x.amenity_group
  FROM homes h CROSS JOIN grouped x
  WHERE (12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(x.lat - h.latitude) / 2) * sin(radians(x.lat - h.latitude) / 2) + cos(radians(h.latitude)) * cos(radians(x.lat)) * sin(radians(x.lon - h.longitude) / 2) * sin(radians(x.lon - h.longitude) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(x.lat - h.latitude) / 2) * sin(radians(x.lat - h.latitude) / 2) + cos(radians(h.latitude)) * cos(radians(x.lat)) * sin(radians(x.lon - h.longitude) / 2) * sin(radians(x.lon - h.longitude) / 2)) END))) <= 0.2e0
)
SELECT h.listing_id,
       count(p.amenity_group) FILTER (WHERE p.amenity_group = 'sustenance') AS sustenance,
       count(p.amenity_group) FILTER (WHERE p.amenity_group = 'transportation') AS transportation,
       count(p.amenity_group) FILTER (WHERE p.amenity_group = 'parking') AS parking,
       count(p.amenity_group) FILTER (WHERE p.amenity_group = 'tourism') AS tourism
FROM homes h LEFT JOIN pairs p USING (listing_id)
GROUP BY h.listing_id
