-- Text points typed: trimmed decimal text to double, 'true'/'false' in any case to boolean.
WITH trimmed AS (
  SELECT name,
         regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat_t,
         regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lon_t,
         lower(regexp_replace(is_franchise, '^\s+|\s+$', '', 'g')) AS flag_t
  FROM point_exports
)
SELECT name,
       CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
       CASE flag_t WHEN 'true' THEN true WHEN 'false' THEN false END AS is_franchise
FROM trimmed
