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
    SELECT unnest(event), lat, lon, date,
           COALESCE(event.message_from, event.reaction_from, event.subscription_user) AS actor,
           COALESCE(event.datetime, event.message_ts) AS t, row_number() OVER () AS rid
    FROM geo_events
),
sent AS (
    SELECT actor, t, min((lat, lon)) AS p FROM ev
    WHERE message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND t IS NOT NULL
    GROUP BY actor, t
),
-- The latest position at or before each event that lacks a coordinate.
placed AS (
    SELECT e.*, e.lat AS plat, e.lon AS plon, 'own' AS position_source, e.t AS position_time
    FROM ev e WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL
    UNION ALL
    SELECT e.*, s.p[1], s.p[2], CASE WHEN s.t IS NOT NULL THEN 'last_message' END, s.t
    FROM ev e ASOF LEFT JOIN sent s ON e.actor = s.actor AND e.t >= s.t
    WHERE e.lat IS NULL OR e.lon IS NULL
),
near AS (
    SELECT rid, first(zone_id ORDER BY km, zone_id) AS zone_id FROM (
        SELECT p.rid, z.zone_id,
               2 * 6371 * asin(least(1, sqrt(
                   pow(sin((radians(p.plat) - radians(z.zlat)) / 2), 2)
                   + cos(radians(p.plat)) * cos(radians(z.zlat))
                     * pow(sin((radians(p.plon) - radians(z.zlon)) / 2), 2)))) AS km
        FROM placed p, located_zones z WHERE p.plat IS NOT NULL
    ) GROUP BY rid
)
SELECT message_id, actor,
       CASE WHEN message_from IS NOT NULL THEN 'message' WHEN reaction_from IS NOT NULL THEN 'reaction'
            WHEN subscription_user IS NOT NULL THEN 'subscription' WHEN registration_user IS NOT NULL THEN 'registration' END AS kind,
       t AS event_time, date, plat AS lat, plon AS lon, zone_id, position_source, position_time
FROM placed LEFT JOIN near USING (rid)
