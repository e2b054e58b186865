-- Rows per exact name and parsed label; null names and labels dropped.
WITH parsed AS (
  SELECT name,
         CASE lower(regexp_replace(is_franchise, '^\s+|\s+$', '', 'g'))
              WHEN 'true' THEN true WHEN 'false' THEN false END AS is_franchise
  FROM point_exports
)
SELECT is_franchise, name, count(*) AS counts
FROM parsed
WHERE name IS NOT NULL AND is_franchise IS NOT NULL
GROUP BY is_franchise, name
