-- Equal-width contour band (5 levels) of every density node.
-- summing the kernel of every point at every node.
WITH current_rows AS (
  SELECT * FROM amenities
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), points AS (
  SELECT node_id, coalesce(map_contains(tags, 'brand'), false) AS is_franchise, lat, lon
  FROM current_rows
  WHERE amenity IN ('restaurant', 'fast_food')
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lon BETWEEN -123.3e0 AND -122.0e0 AND lat BETWEEN 49.0e0 AND 49.38e0
), bw AS (
  SELECT is_franchise, count(*) AS n,
         1.06e0 * stddev_pop(lon) * pow(count(*), -1.0e0 / 6) AS h_lon,
         1.06e0 * stddev_pop(lat) * pow(count(*), -1.0e0 / 6) AS h_lat
  FROM points GROUP BY is_franchise
  HAVING count(*) >= 2 AND stddev_pop(lon) > 0 AND stddev_pop(lat) > 0
), axis AS (
  SELECT CAST(i AS INTEGER) AS i FROM range(300) t(i)
), kx AS (
  SELECT p.is_franchise, p.node_id, a.i AS ix,
         exp(-0.5e0 * pow((-123.3e0 + a.i * 1.3e0 / 299 - p.lon) / b.h_lon, 2)) AS k
  FROM points p JOIN bw b USING (is_franchise), axis a
), ky AS (
  SELECT p.is_franchise, p.node_id, a.i AS iy,
         exp(-0.5e0 * pow((49.0e0 + a.i * 0.38e0 / 299 - p.lat) / b.h_lat, 2)) AS k
  FROM points p JOIN bw b USING (is_franchise), axis a
), sums AS (
  SELECT kx.is_franchise, ix, iy, sum(kx.k * ky.k) AS s
  FROM kx JOIN ky ON kx.is_franchise = ky.is_franchise AND kx.node_id = ky.node_id
  GROUP BY ALL
), grid AS (
SELECT s.is_franchise, s.ix, s.iy,
       49.0e0 + s.iy * 0.38e0 / 299 AS lat,
       -123.3e0 + s.ix * 1.3e0 / 299 AS lon,
       s.s / (2 * pi() * b.n * b.h_lon * b.h_lat) AS density
FROM sums s JOIN bw b USING (is_franchise)
)
SELECT g.is_franchise, g.ix, g.iy,
       CAST(least(floor(5 * g.density / m.max_density), 4) AS INTEGER) AS band
FROM grid g JOIN (SELECT is_franchise, max(density) AS max_density FROM grid GROUP BY is_franchise) m
  USING (is_franchise)
