-- Ranked listings and grouped amenities, as they are before they are written.
WITH homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings
  WHERE score IS NOT NULL AND NOT isnan(score) AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), current_rows AS (
  SELECT * FROM amenities QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT 'listing' AS kind, listing_id AS id, row_number() OVER (ORDER BY score DESC, listing_id) AS rank,
       CAST(NULL AS VARCHAR) AS amenity, name, latitude AS lat, longitude AS lon FROM homes
UNION ALL
SELECT 'amenity', node_id, NULL, g.amenity_group, name, lat, lon
FROM current_rows c LEFT JOIN amenity_groups g USING (amenity) WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
