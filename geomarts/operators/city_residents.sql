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
pts AS (
    SELECT message_from AS user_id, COALESCE(datetime, message_ts) AS t, date, zone_id, city, tz, distance_km
    FROM zoned
    WHERE message_from IS NOT NULL AND COALESCE(datetime, message_ts) IS NOT NULL 
),
red AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, t ORDER BY distance_km, zone_id, date) AS rn FROM pts
    ) WHERE rn = 1
),
seq AS (
    SELECT *, lag(city) OVER (PARTITION BY user_id ORDER BY t) AS prev_city FROM red
),
runs AS (
    SELECT *, sum(CASE WHEN prev_city IS NOT NULL AND city <> prev_city THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM seq
),
stays AS (
    SELECT user_id, run_id, min(city) AS city,
           arg_max(zone_id, t) AS zone_id, arg_max(tz, t) AS tz,
           min(date) AS start_date, max(date) AS end_date,
           CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS days,
           min(t) AS first_time, max(t) AS last_time
    FROM runs GROUP BY user_id, run_id
)
,
prof AS (
    SELECT user_id, arg_max(city, run_id) AS act_city,
           arg_max(timezone(tz, timezone('UTC', last_time)), run_id) AS local_time,
           arg_max(first_time, run_id) AS away_since,
           arg_max(CASE WHEN days >= 27 THEN city END, CASE WHEN days >= 27 THEN (end_date, run_id) END) AS home_city
    FROM stays GROUP BY user_id
)
,
cities AS (
    SELECT home_city AS city, 1 AS res, 0 AS pres, 0 AS both_r FROM prof WHERE home_city IS NOT NULL
    UNION ALL
    SELECT act_city, 0, 1, CASE WHEN home_city = act_city THEN 1 ELSE 0 END FROM prof WHERE act_city IS NOT NULL
)
SELECT city, CAST(sum(res) AS BIGINT) AS residents, CAST(sum(pres) AS BIGINT) AS present,
       CAST(sum(both_r) AS BIGINT) AS present_residents, CAST(sum(pres) - sum(both_r) AS BIGINT) AS visitors
FROM cities GROUP BY city
