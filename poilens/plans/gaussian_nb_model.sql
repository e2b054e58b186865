-- Gaussian naive Bayes parameters per label and feature, variances smoothed.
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
  SELECT label, count(*) AS n, avg(lat) AS m_lat, var_pop(lat) AS v_lat,
         avg(lon) AS m_lon, var_pop(lon) AS v_lon
  FROM train GROUP BY label
)
SELECT label, 'lat' AS feature, n / total AS prior, m_lat AS mean, v_lat + e AS var FROM per, eps
UNION ALL
SELECT label, 'lon', n / total, m_lon, v_lon + e FROM per, eps
