-- Chains and independents per neighbourhood by nearest centre; ties to the smaller name.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur AS (
  SELECT node_id, amenity, name, lat, lon, tags FROM current_rows WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), rest AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name, lat, lon,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM cur WHERE amenity IN ('restaurant', 'fast_food')
), assigned AS (
  SELECT r.node_id, r.is_franchise, n.neighbourhood
  FROM rest r CROSS JOIN neighbourhoods n
  QUALIFY row_number() OVER (PARTITION BY r.node_id
                             ORDER BY (12742.0e0 * asin(sqrt(CASE WHEN (sin(radians(n.lat - r.lat) / 2) * sin(radians(n.lat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - r.lon) / 2) * sin(radians(n.lon - r.lon) / 2)) > 1 THEN 1.0e0 ELSE (sin(radians(n.lat - r.lat) / 2) * sin(radians(n.lat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - r.lon) / 2) * sin(radians(n.lon - r.lon) / 2)) END))), n.neighbourhood) = 1
), counted AS (
  SELECT neighbourhood,
         count(*) FILTER (WHERE is_franchise) AS chains,
         count(*) FILTER (WHERE NOT is_franchise) AS independents
  FROM assigned GROUP BY neighbourhood
)
SELECT n.neighbourhood, coalesce(c.chains, 0) AS chains, coalesce(c.independents, 0) AS independents,
       CASE WHEN coalesce(c.chains, 0) + coalesce(c.independents, 0) > 0
            THEN c.chains / (c.chains + c.independents) END AS chain_share
FROM neighbourhoods n LEFT JOIN counted c USING (neighbourhood)
