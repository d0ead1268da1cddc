-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH a AS (
    SELECT COALESCE(event.message_from, event.reaction_from, event.subscription_user) AS user_id,
           max(COALESCE(event.datetime, event.message_ts)) AS last_seen
    FROM geo_events
    WHERE COALESCE(event.message_from, event.reaction_from, event.subscription_user) IS NOT NULL
      AND date <= (SELECT max(date) FROM geo_events)
    GROUP BY ALL
)
SELECT user_id, last_seen,
       CAST(date_diff('day', CAST(last_seen AS DATE), (SELECT max(date) FROM geo_events)) AS INTEGER) AS idle
FROM a WHERE last_seen IS NOT NULL
  AND date_diff('day', CAST(last_seen AS DATE), (SELECT max(date) FROM geo_events)) >= 30
