-- Chains and independents at the end of every year, from the newest state of every node.
WITH changes AS (
  SELECT DISTINCT ON (node_id, version) node_id, version, version * 2 AS change, "timestamp" AS start,
         amenity IN ('restaurant', 'fast_food') AS is_restaurant, lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise, lat, lon
  FROM amenities
  UNION ALL
  SELECT DISTINCT node_id, version, version * 2 + 1, deleted_at, false, NULL, NULL, NULL, NULL FROM amenity_deletions
), years AS (
  SELECT unnest(range(min(year("timestamp")), max(year("timestamp")) + 1)) AS year FROM amenities
), states AS (
  SELECT year, node_id, arg_max(is_restaurant, change) AS is_restaurant, arg_max({'f': is_franchise}, change).f AS is_franchise
  FROM years JOIN changes ON year(start) <= year GROUP BY year, node_id
), counted AS (
  SELECT years.year, count(*) FILTER (WHERE is_restaurant AND is_franchise) AS chains,
         count(*) FILTER (WHERE is_restaurant AND NOT is_franchise) AS independents
  FROM years LEFT JOIN states ON years.year = states.year GROUP BY years.year
)
SELECT CAST(year AS INTEGER) AS year, chains, independents,
       CASE WHEN chains + independents > 0 THEN chains / (chains + independents) END AS chain_share
FROM counted
