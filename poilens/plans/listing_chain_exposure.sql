-- Restaurants of each class within 500 m of every listing.
WITH current_rows AS (
  SELECT * FROM amenities QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), rest AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon, coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows WHERE amenity IN ('restaurant', 'fast_food')
), homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT h.listing_id, count(r.node_id) FILTER (WHERE r.is_franchise) AS chains,
         count(r.node_id) FILTER (WHERE NOT r.is_franchise) AS independents
  FROM homes h LEFT JOIN (SELECT * FROM rest WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) r
    ON 12742.0e0 * asin(sqrt(least(1.0e0, pow(sin(radians(r.lat - h.latitude) / 2), 2)
       + cos(radians(h.latitude)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - h.longitude) / 2), 2)))) <= 0.5e0
  GROUP BY h.listing_id
)
SELECT listing_id, chains, independents,
       CASE WHEN chains + independents > 0 THEN chains / (chains + independents) END AS chain_share
FROM near
