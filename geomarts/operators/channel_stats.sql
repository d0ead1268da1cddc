-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH subs AS (
    SELECT DISTINCT event.subscription_user AS user_id, event.subscription_channel AS channel_id
    FROM geo_events
    WHERE event.subscription_user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
s AS (SELECT channel_id, count(*) AS subscribers FROM subs GROUP BY ALL),
p AS (
    SELECT event.message_channel_to AS channel_id, count(*) AS posts, count(DISTINCT event.message_from) AS posters
    FROM geo_events WHERE event.message_channel_to IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(s.channel_id, p.channel_id) AS channel_id, COALESCE(subscribers, 0) AS subscribers,
       COALESCE(posts, 0) AS posts, COALESCE(posters, 0) AS posters,
       CAST(COALESCE(subscribers, 0) * (COALESCE(subscribers, 0) - 1) / 2 AS BIGINT) AS subscriber_pairs
FROM s FULL OUTER JOIN p ON s.channel_id = p.channel_id
