-- DuckDB reference query over views geo_events, geo_cities, event_feed.
SELECT least(event.message_from, event.message_to) AS u1,
       greatest(event.message_from, event.message_to) AS u2,
       count(*) AS messages,
       min(COALESCE(event.message_ts, event.datetime)) AS first_time,
       max(COALESCE(event.message_ts, event.datetime)) AS last_time
FROM geo_events WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL
GROUP BY ALL
