-- Per class: distinct names, named locations, mean and largest branch count.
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
       count(*) AS distinct_names,
       CAST(sum(counts) AS BIGINT) AS named_locations,
       CAST(sum(counts) AS DOUBLE) / count(*) AS mean_branches,
       max(counts) AS max_branches
FROM counts
GROUP BY is_franchise
