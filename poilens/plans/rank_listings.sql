-- Listings ranked by score with captions; the first red, the rest blue.
WITH homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), ranked AS (
  SELECT listing_id, CAST(row_number() OVER (ORDER BY score DESC, listing_id) AS BIGINT) AS rank,
         latitude, longitude, name
  FROM homes WHERE score IS NOT NULL
)
SELECT listing_id, rank, latitude, longitude,
       '#' || CAST(rank AS VARCHAR) || chr(10) || 'Name: ' || coalesce(name, '') AS caption,
       CASE WHEN rank = 1 THEN 'red' ELSE 'blue' END AS color
FROM ranked
