-- The highest-version row of every node.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, version, "timestamp", lat, lon, amenity, name, tags FROM current_rows
