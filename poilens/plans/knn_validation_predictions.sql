-- Vote of the 4 training rows nearest to each held-out row (raw degrees, ties to smaller id).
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
, held AS (SELECT * FROM split WHERE is_valid), nn AS (
  SELECT h.node_id, h.label, t.label AS tlabel,
         row_number() OVER (PARTITION BY h.node_id
                            ORDER BY sqrt((t.lat - h.lat) * (t.lat - h.lat) + (t.lon - h.lon) * (t.lon - h.lon)),
                                     t.node_id) AS r
  FROM held h CROSS JOIN train t
)
SELECT node_id, label, CAST(count(*) FILTER (WHERE tlabel = 1.0) AS INTEGER) AS chains,
       count(*) FILTER (WHERE tlabel = 1.0) * 2 > count(*) AS prediction
FROM nn WHERE r <= 4 GROUP BY node_id, label
