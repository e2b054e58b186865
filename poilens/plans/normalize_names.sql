-- Distinct raw restaurant names and their folded forms: marks dropped, special
-- letters spelled out, typographic punctuation made plain, lower-cased.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), names AS (
  SELECT DISTINCT name FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food') AND name IS NOT NULL
)
SELECT name,
       lower(
         replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
         translate(strip_accents(name),
                   '‘’‚‛′“”„‟″‐‑‒–—―−',
                   '''''''''''"""""-------'),
         'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'),
         'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L')) AS norm_name
FROM names
