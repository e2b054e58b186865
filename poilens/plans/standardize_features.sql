-- z-scores from the training rows' means and population deviations.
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
, held AS (SELECT * FROM split WHERE is_valid), stats AS (
  SELECT avg(lat) AS m_lat, stddev_pop(lat) AS s_lat, avg(lon) AS m_lon, stddev_pop(lon) AS s_lon FROM train
)
SELECT node_id,
       (lat - m_lat) / CASE WHEN s_lat = 0 THEN 1 ELSE s_lat END AS z_lat,
       (lon - m_lon) / CASE WHEN s_lon = 0 THEN 1 ELSE s_lon END AS z_lon
FROM split, stats
