-- Chains, independents and chain share per zoom-11 map cell.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), points AS (
  SELECT coalesce(map_contains(tags, 'brand'), false) AS is_franchise, lat, lon
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), cells AS (
  SELECT is_franchise,
         CAST(floor(524288.0 * (lon + 180.0) / 360.0 / 16) AS BIGINT) AS cx,
         CAST(floor(524288.0 * (1.0 - asinh(tan(radians(greatest(least(lat, 85.0511e0), -85.0511e0)))) / pi()) / 2.0 / 16) AS BIGINT) AS cy
  FROM points
)
SELECT cx, cy,
       count(*) FILTER (WHERE is_franchise) AS chains,
       count(*) FILTER (WHERE NOT is_franchise) AS independents,
       count(*) FILTER (WHERE is_franchise) / count(*) AS chain_share
FROM cells GROUP BY cx, cy
