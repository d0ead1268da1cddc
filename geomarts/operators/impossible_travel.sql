-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH zones AS (
    SELECT id AS zone_id, city,
           TRY_CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           TRY_CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           COALESCE(NULLIF(trim(timezone), ''),
               CASE
                   WHEN city IN ('Sydney', 'Newcastle', 'Wollongong', 'Central Coast') THEN 'Australia/Sydney'
                   WHEN city IN ('Melbourne', 'Geelong', 'Ballarat') THEN 'Australia/Melbourne'
                   WHEN city IN ('Brisbane', 'Gold Coast', 'Rockhampton', 'Townsville', 'Cairns') THEN 'Australia/Brisbane'
                   WHEN city IN ('Adelaide', 'Perth', 'Darwin', 'Hobart', 'Canberra') THEN 'Australia/' || city
               END,
               'Australia/Sydney') AS timezone
    FROM geo_cities
),
located_zones AS (
    SELECT * FROM zones WHERE zlat IS NOT NULL AND zlon IS NOT NULL
),
ev AS MATERIALIZED (
    SELECT unnest(event), event_type, lat, lon, date,
           COALESCE(event.message_from, event.reaction_from, event.subscription_user) AS actor,
           row_number() OVER () AS rid
    FROM geo_events
),
dist AS (
    SELECT e.*, z.zone_id, z.city, z.timezone AS tz,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin((radians(e.lat) - radians(z.zlat)) / 2), 2)
               + cos(radians(e.lat)) * cos(radians(z.zlat))
                 * pow(sin((radians(e.lon) - radians(z.zlon)) / 2), 2)))) AS distance_km
    FROM ev e, located_zones z
    WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL
),
zoned AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, zone_id) AS rn FROM dist
    ) WHERE rn = 1
),
points AS (
    SELECT message_from AS user_id, COALESCE(datetime, message_ts) AS t, lat, lon, city FROM zoned
    WHERE message_from IS NOT NULL AND COALESCE(datetime, message_ts) IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY message_from, t ORDER BY distance_km, zone_id, date) = 1
),
moves AS (
    SELECT *, lag(t) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(city) OVER w AS city0
    FROM points WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
far AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        pow(sin((radians(lat) - radians(lat0)) / 2), 2)
        + cos(radians(lat)) * cos(radians(lat0)) * pow(sin((radians(lon) - radians(lon0)) / 2), 2)))) AS distance_km
    FROM moves WHERE t0 IS NOT NULL
)
SELECT user_id, t AS to_time, t0 AS from_time, city0 AS from_city, city AS to_city, distance_km,
       distance_km / ((epoch_us(t) - epoch_us(t0)) / 3.6e9) AS kmh
FROM far WHERE distance_km >= 50 AND kmh > 1000
