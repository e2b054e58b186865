WITH homes AS (
    SELECT DISTINCT listing_id, scraped_at, score, price, latitude, longitude
    FROM listings
    WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), changes AS (
    SELECT DISTINCT node_id, 2 * version::bigint AS change, timestamp AS start, lat, lon,
           amenity IN ('restaurant', 'fast_food') AS is_restaurant, coalesce(map_contains(tags, 'brand'), false) AS is_chain
    FROM amenities
    UNION ALL
    SELECT DISTINCT node_id, 2 * version::bigint + 1, deleted_at, NULL, NULL, false, false FROM amenity_deletions
), touched AS (
    -- Only nodes that ever stood near a listing matter to it.
    SELECT DISTINCT h.listing_id, h.scraped_at, h.latitude, h.longitude, c.node_id
    FROM homes h JOIN changes c ON c.lat BETWEEN h.latitude - 0.01 AND h.latitude + 0.01 AND c.lon BETWEEN h.longitude - 0.05 AND h.longitude + 0.05
), states AS (
    SELECT t.listing_id, t.latitude, t.longitude, arg_max(struct_pack(lat := c.lat, lon := c.lon, ok := c.is_restaurant, chain := c.is_chain), c.change) AS s
    FROM touched t JOIN changes c ON c.node_id = t.node_id AND c.start <= t.scraped_at
    GROUP BY t.listing_id, t.latitude, t.longitude, t.node_id
), near AS (
    SELECT listing_id, s.chain AS is_chain FROM states
    WHERE s.ok AND 12742 * asin(sqrt(pow(sin(radians(s.lat - latitude) / 2), 2)
          + cos(radians(latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - longitude) / 2), 2))) <= 0.5
)
SELECT h.listing_id, h.scraped_at, h.score, h.price, count(*) FILTER (n.is_chain) AS chains, count(*) FILTER (NOT n.is_chain) AS independents
FROM homes h LEFT JOIN near n USING (listing_id)
GROUP BY ALL
