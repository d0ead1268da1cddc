-- DuckDB reference query over views geo_events, geo_cities, event_feed.
SELECT event.subscription_user AS user_id, event.subscription_channel AS channel_id,
       min(COALESCE(event.datetime, event.message_ts)) AS first_subscribed, count(*) AS times
FROM geo_events
WHERE event.subscription_user IS NOT NULL AND event.subscription_channel IS NOT NULL
GROUP BY ALL
