-- DuckDB reference query over views geo_events and geo_cities: the profile of every day,
-- from all events dated up to it, and then runs of equal days.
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
    SELECT message_from AS user_id, COALESCE(datetime, message_ts) AS t, date, zone_id, city, distance_km
    FROM zoned
    WHERE message_from IS NOT NULL AND COALESCE(datetime, message_ts) IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS d FROM geo_events
),
red AS (
    SELECT d, user_id, t, arg_min((date, city), (distance_km, zone_id, date)) AS p
    FROM pts JOIN days ON date <= d GROUP BY d, user_id, t
),
seq AS (
    SELECT d, user_id, t, p[1] AS date, p[2] AS city, lag(p[2]) OVER (PARTITION BY d, user_id ORDER BY t) AS prev_city FROM red
),
runs AS (
    SELECT *, sum(CASE WHEN city <> prev_city THEN 1 ELSE 0 END) OVER (PARTITION BY d, user_id ORDER BY t) AS run_id FROM seq
),
stays AS (
    SELECT d, user_id, run_id, min(city) AS city, min(date) AS start_date, max(date) AS end_date FROM runs GROUP BY d, user_id, run_id
),
profiles AS (
    SELECT d, user_id, arg_max(city, run_id) AS act_city, count(*) AS travel_count,
           arg_max(city, (end_date, run_id)) FILTER (WHERE end_date - start_date >= 27) AS home_city
    FROM stays GROUP BY d, user_id
),
changed AS (
    SELECT *, CASE WHEN (act_city, travel_count) = (lag(act_city) OVER w, lag(travel_count) OVER w)
                    AND home_city IS NOT DISTINCT FROM lag(home_city) OVER w THEN 0 ELSE 1 END AS new
    FROM profiles WINDOW w AS (PARTITION BY user_id ORDER BY d)
),
spells AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY d) AS spell FROM changed
)
SELECT user_id, min(d) AS valid_from, NULLIF(max(d), (SELECT max(d) FROM days)) AS valid_to,
       any_value(act_city) AS act_city, any_value(home_city) AS home_city, any_value(travel_count) AS travel_count
FROM spells GROUP BY user_id, spell
