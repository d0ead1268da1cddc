-- DuckDB reference query over views geo_events, geo_cities, event_feed.
SELECT event.message_id AS message_id,
       COALESCE(event.message_from, event.reaction_from, event.subscription_user) AS actor,
       COALESCE(event.datetime, event.message_ts) AS event_time, date,
       CAST(date_diff('day', CAST(COALESCE(event.datetime, event.message_ts) AS DATE), date) AS INTEGER) AS lag_days
FROM geo_events
WHERE COALESCE(event.datetime, event.message_ts) IS NOT NULL
  AND CAST(COALESCE(event.datetime, event.message_ts) AS DATE) <> date
