-- Every pair of a top-10 listing and a food amenity within 3 km.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), anchors AS (
  SELECT * FROM homes WHERE score IS NOT NULL ORDER BY score DESC, listing_id LIMIT 10
), food AS (
  SELECT c.* FROM cur c JOIN amenity_groups g ON c.amenity = g.amenity WHERE g.amenity_group = 'sustenance'
), pairs AS (
  SELECT a.listing_id, f.node_id, (12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(f.lat - a.latitude) / 2) * sin(radians(f.lat - a.latitude) / 2) + cos(radians(a.latitude)) * cos(radians(f.lat)) * sin(radians(f.lon - a.longitude) / 2) * sin(radians(f.lon - a.longitude) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(f.lat - a.latitude) / 2) * sin(radians(f.lat - a.latitude) / 2) + cos(radians(a.latitude)) * cos(radians(f.lat)) * sin(radians(f.lon - a.longitude) / 2) * sin(radians(f.lon - a.longitude) / 2)) END))) AS distance_km
  FROM anchors a CROSS JOIN food f
)
SELECT * FROM pairs WHERE distance_km <= 3.0e0
