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
rows AS (
    SELECT actor, CAST(message_id IS NOT NULL AS INTEGER) AS is_msg,
           CAST(reaction_from IS NOT NULL AS INTEGER) AS is_react,
           CAST(subscription_user IS NOT NULL AS INTEGER) AS is_sub,
           COALESCE(datetime, message_ts) AS t, date, lat, lon, zone_id,
           CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(date_trunc('week', date) AS DATE) AS week
    FROM zoned 
)
,
weekly AS (
    SELECT month, week, zone_id,
           CAST(sum(is_msg) AS BIGINT) AS week_message,
           CAST(sum(is_react) AS BIGINT) AS week_reaction,
           CAST(sum(is_sub) AS BIGINT) AS week_subscription,
           count(*) AS week_events
    FROM rows GROUP BY ALL
)
SELECT *,
       CAST(sum(week_message) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_message,
       CAST(sum(week_reaction) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_reaction,
       CAST(sum(week_subscription) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_subscription
FROM weekly
