-- Names of each class numbered from 0 in code-point order.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), restaurants AS (
  SELECT lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
), counts AS (
  SELECT is_franchise, name, count(*) AS counts
  FROM restaurants WHERE name IS NOT NULL
  GROUP BY is_franchise, name
)
SELECT is_franchise,
       CAST(row_number() OVER (PARTITION BY is_franchise ORDER BY name) - 1 AS BIGINT) AS idx,
       name, counts
FROM counts
