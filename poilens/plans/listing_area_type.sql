-- Vote of the 4 restaurants nearest to each listing (raw degrees, ties to smaller node id).
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), points AS (
  SELECT node_id, lat, lon, CAST(coalesce(map_contains(tags, 'brand'), false) AS DOUBLE) AS label
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), split AS (
  SELECT *, CAST('0x' || substr(md5('11:' || CAST(node_id AS VARCHAR)), 1, 8) AS BIGINT) < 1073741824 AS is_valid
  FROM points
), train AS (SELECT * FROM split WHERE NOT is_valid)
, held AS (SELECT * FROM split WHERE is_valid), homes AS (
  SELECT DISTINCT ON (listing_id) listing_id, latitude, longitude FROM listings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), nn AS (
  SELECT h.listing_id, p.label,
         row_number() OVER (PARTITION BY h.listing_id
                            ORDER BY sqrt((p.lat - h.latitude) * (p.lat - h.latitude)
                                          + (p.lon - h.longitude) * (p.lon - h.longitude)), p.node_id) AS r
  FROM homes h CROSS JOIN points p
)
SELECT listing_id, CAST(count(*) FILTER (WHERE label = 1.0) AS INTEGER) AS chains,
       count(*) FILTER (WHERE label = 1.0) * 2 > count(*) AS chain_area
FROM nn WHERE r <= 4 GROUP BY listing_id
