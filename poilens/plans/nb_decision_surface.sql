-- Gaussian naive Bayes class at every node of the 130 x 130 grid.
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
, held AS (SELECT * FROM split WHERE is_valid), eps AS (
  SELECT 1e-9 * greatest(var_pop(lat), var_pop(lon)) AS e, count(*) AS total FROM train
), per AS (
  SELECT label, count(*) / any_value(total) AS prior, avg(lat) AS m_lat, var_pop(lat) + any_value(e) AS v_lat,
         avg(lon) AS m_lon, var_pop(lon) + any_value(e) AS v_lon
  FROM train, eps GROUP BY label
), grid AS (
  SELECT CAST(i // 130 AS INTEGER) AS ix, CAST(i % 130 AS INTEGER) AS iy,
         49.0e0 + (i % 130) * 0.38e0 / 129 AS lat, -123.3e0 + (i // 130) * 1.3e0 / 129 AS lon
  FROM range(16900) t(i)
), scored AS (
  SELECT g.ix, g.iy, g.lat, g.lon, p.label,
         ln(p.prior) - 0.5e0 * ((ln(2 * pi() * p.v_lat) + (g.lat - p.m_lat) * (g.lat - p.m_lat) / p.v_lat)
                               + (ln(2 * pi() * p.v_lon) + (g.lon - p.m_lon) * (g.lon - p.m_lon) / p.v_lon)) AS score
  FROM grid g CROSS JOIN per p
), cmp AS (
  SELECT ix, iy, lat, lon,
         coalesce(max(score) FILTER (WHERE label = 1.0), -1e308) > coalesce(max(score) FILTER (WHERE label = 0.0), -1e308) AS prediction
  FROM scored GROUP BY ix, iy, lat, lon
)
SELECT ix, iy, lat, lon, prediction, CAST(CASE WHEN prediction THEN 0 ELSE 1 END AS INTEGER) AS class_code
FROM cmp
