-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH ev AS (
    SELECT event, event_type, lat, lon, date, count(*) AS n FROM geo_events GROUP BY ALL
),
f AS (
    SELECT n, date, lat, lon, event_type, event.datetime AS datetime, event.message_ts AS message_ts,
           event.registration_user AS registration_user,
           COALESCE(event.message_from, event.reaction_from, event.subscription_user) AS actor,
           CASE WHEN event.message_from IS NOT NULL THEN 'message'
                WHEN event.reaction_from IS NOT NULL THEN 'reaction'
                WHEN event.subscription_user IS NOT NULL THEN 'subscription'
                WHEN event.registration_user IS NOT NULL THEN 'registration' END AS kind
    FROM ev
)
SELECT date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN lat IS NULL OR lon IS NULL THEN n ELSE 0 END) AS BIGINT) AS unlocated,
       CAST(sum(CASE WHEN (lat IS NULL) <> (lon IS NULL) THEN n ELSE 0 END) AS BIGINT) AS half_located,
       CAST(sum(CASE WHEN datetime IS NULL AND message_ts IS NULL THEN n ELSE 0 END) AS BIGINT) AS no_time,
       CAST(sum(CASE WHEN actor IS NULL AND registration_user IS NULL THEN n ELSE 0 END) AS BIGINT) AS no_actor,
       CAST(sum(CASE WHEN COALESCE(datetime, message_ts) IS NOT NULL
                     AND CAST(COALESCE(datetime, message_ts) AS DATE) <> date THEN n ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN kind IS NULL OR (event_type IS NOT NULL AND event_type <> kind) THEN n ELSE 0 END) AS BIGINT) AS kind_mismatch,
       CAST(sum(CASE WHEN lat = 0 AND lon = 0 THEN n ELSE 0 END) AS BIGINT) AS null_island
FROM f GROUP BY date
