-- One row per listing with valid coordinates and its canonical neighbourhood.
WITH homes AS (
  SELECT DISTINCT ON (listing_id) * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT h.listing_id, h.name, n.neighbourhood, h.latitude, h.longitude, h.score, h.review_count, h.price
FROM homes h
LEFT JOIN neighbourhoods n
  ON lower(regexp_replace(h.neighbourhood, '^\s+|\s+$', '', 'g')) = lower(n.neighbourhood)
