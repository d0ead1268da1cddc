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
)
,
lastpos AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT message_from AS user_id, lat, lon, date, COALESCE(message_ts, datetime) AS ts, zone_id, city, tz,
               row_number() OVER (PARTITION BY message_from
                                  ORDER BY date DESC, COALESCE(message_ts, datetime) DESC NULLS LAST, lat, lon) AS rn
        FROM zoned WHERE message_from IS NOT NULL
    ) WHERE rn = 1
)
,
subs AS (
    SELECT DISTINCT event.subscription_user AS user_id, event.subscription_channel AS channel_id
    FROM geo_events
    WHERE event.subscription_user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
a AS (
    SELECT s.channel_id, l.zone_id, count(*) AS subscribers FROM subs s JOIN lastpos l USING (user_id) GROUP BY ALL
)
SELECT *, subscribers / sum(subscribers) OVER (PARTITION BY channel_id) AS share FROM a
