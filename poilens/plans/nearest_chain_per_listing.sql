-- The closest chain restaurant to every listing; ties to the smaller node id.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), rest AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM cur WHERE amenity IN ('restaurant', 'fast_food')
), homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT h.listing_id, r.node_id, r.name,
         (12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(r.lat - h.latitude) / 2) * sin(radians(r.lat - h.latitude) / 2) + cos(radians(h.latitude)) * cos(radians(r.lat)) * sin(radians(r.lon - h.longitude) / 2) * sin(radians(r.lon - h.longitude) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(r.lat - h.latitude) / 2) * sin(radians(r.lat - h.latitude) / 2) + cos(radians(h.latitude)) * cos(radians(r.lat)) * sin(radians(r.lon - h.longitude) / 2) * sin(radians(r.lon - h.longitude) / 2)) END))) AS distance_km
  FROM homes h CROSS JOIN rest r WHERE r.is_franchise
)
SELECT listing_id, node_id, name, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY distance_km, node_id) = 1
