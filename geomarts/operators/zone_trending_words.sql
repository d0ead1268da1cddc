-- DuckDB reference query over views geo_events and geo_cities.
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
)
,
sent AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week, zone_id, message_from, message_body
    FROM zoned WHERE message_from IS NOT NULL AND message_body IS NOT NULL
),
senders AS (
    SELECT week, zone_id, count(DISTINCT message_from) AS n FROM sent GROUP BY ALL
),
used AS (
    SELECT week, zone_id, message_from, lower(unnest(regexp_extract_all(message_body, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM sent
),
users AS (
    SELECT week, zone_id, word, count(DISTINCT message_from) AS n FROM used GROUP BY ALL
),
grown AS (
    SELECT u.week, u.zone_id, u.word, u.n AS users, b.n AS before, u.n * b.n - s.n * COALESCE(o.n, 0) AS gain
    FROM users u
    JOIN senders s USING (week, zone_id)
    JOIN senders b ON b.zone_id = u.zone_id AND b.week = u.week - 7
    LEFT JOIN users o ON o.zone_id = u.zone_id AND o.week = u.week - 7 AND o.word = u.word
)
SELECT week, zone_id, CAST(row_number() OVER (PARTITION BY week, zone_id ORDER BY gain DESC, word) AS INTEGER) AS rank,
       word, users, gain / before AS growth
FROM grown WHERE gain > 0
QUALIFY rank <= 10
