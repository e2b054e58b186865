-- List labelling after folding both the restaurant names and the list names.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), restaurants AS (
  SELECT node_id, lower(replace(name, 'İ', 'i' || chr(775))) AS name
  FROM current_rows WHERE amenity IN ('restaurant', 'fast_food')
), folded_list AS (
  SELECT DISTINCT lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(translate(strip_accents(name), '‘’‚‛′“”„‟″‐‑‒–—―−', '''''''''''"""""-------'), 'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L')) AS folded FROM chain_names WHERE name IS NOT NULL
)
SELECT node_id, name,
       name IS NOT NULL AND lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(translate(strip_accents(name), '‘’‚‛′“”„‟″‐‑‒–—―−', '''''''''''"""""-------'), 'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L')) IN (SELECT folded FROM folded_list) AS is_franchise
FROM restaurants
