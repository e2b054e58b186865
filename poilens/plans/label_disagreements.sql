-- Names where brand tag and list membership disagree for some location.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), restaurants AS (
  SELECT node_id, version, "timestamp", lat, lon, amenity, tags,
         lower(replace(name, 'İ', 'i' || chr(775))) AS name,
         coalesce(map_contains(tags, 'brand'), false) AS is_franchise
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
), marked AS (
  SELECT name, is_franchise AS tagged,
         name IN (SELECT name FROM chain_names WHERE name IS NOT NULL) AS listed
  FROM restaurants WHERE name IS NOT NULL
)
SELECT name, count(*) AS locations,
       count(*) FILTER (WHERE tagged AND NOT listed) AS tagged_only,
       count(*) FILTER (WHERE listed AND NOT tagged) AS listed_only
FROM marked
GROUP BY name
HAVING count(*) FILTER (WHERE tagged <> listed) > 0
