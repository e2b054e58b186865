WITH current AS (
    SELECT * FROM amenities QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), points AS (
    SELECT lon, greatest(-85.0511, least(85.0511, lat)) AS lat,
           coalesce(map_contains(tags, 'brand'), false) AS is_chain
    FROM current
    WHERE amenity IN ('restaurant', 'fast_food') AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT zoom::int AS zoom,
       floor(256 * 2 ** zoom * (lon + 180) / 360 / 16)::bigint AS cx,
       floor(256 * 2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2 / 16)::bigint AS cy,
       count(*) FILTER (is_chain) AS chains,
       count(*) FILTER (NOT is_chain) AS independents
FROM points, range(19) AS z(zoom)
GROUP BY ALL
