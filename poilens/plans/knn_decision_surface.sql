-- Vote of the 4 nearest training rows at every node of the 130 x 130 grid.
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
, held AS (SELECT * FROM split WHERE is_valid), grid AS (
  SELECT CAST(i // 130 AS INTEGER) AS ix, CAST(i % 130 AS INTEGER) AS iy,
         49.0e0 + (i % 130) * 0.38e0 / 129 AS lat, -123.3e0 + (i // 130) * 1.3e0 / 129 AS lon
  FROM range(16900) t(i)
), nn AS (
  SELECT g.ix, g.iy, g.lat, g.lon, t.label AS tlabel,
         row_number() OVER (PARTITION BY g.ix, g.iy
                            ORDER BY sqrt((t.lat - g.lat) * (t.lat - g.lat) + (t.lon - g.lon) * (t.lon - g.lon)),
                                     t.node_id) AS r
  FROM grid g CROSS JOIN train t
), votes AS (
  SELECT ix, iy, lat, lon, count(*) FILTER (WHERE tlabel = 1.0) * 2 > count(*) AS prediction
  FROM nn WHERE r <= 4 GROUP BY ix, iy, lat, lon
)
SELECT ix, iy, lat, lon, prediction, CAST(CASE WHEN prediction THEN 0 ELSE 1 END AS INTEGER) AS class_code
FROM votes
