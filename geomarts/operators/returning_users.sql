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
weeks AS MATERIALIZED (
    SELECT DISTINCT zone_id, CAST(date_trunc('week', date) AS DATE) AS week, actor FROM zoned WHERE actor IS NOT NULL
),
sizes AS (SELECT zone_id, week, count(*) AS n FROM weeks GROUP BY ALL),
shared AS (
    SELECT a.zone_id, a.week AS earlier_week, b.week AS later_week, count(*) AS n
    FROM weeks a JOIN weeks b ON a.zone_id = b.zone_id AND a.actor = b.actor AND a.week < b.week GROUP BY ALL
)
-- Exact numbers; estimates equal them while no week has more than 32,768 users.
SELECT a.zone_id, a.week AS earlier_week, b.week AS later_week, CAST(COALESCE(s.n, 0) AS DOUBLE) AS returned,
       CAST(a.n - COALESCE(s.n, 0) AS DOUBLE) AS lapsed, CAST(b.n - COALESCE(s.n, 0) AS DOUBLE) AS gained
FROM sizes a JOIN sizes b ON a.zone_id = b.zone_id AND a.week < b.week
LEFT JOIN shared s ON s.zone_id = a.zone_id AND s.earlier_week = a.week AND s.later_week = b.week
