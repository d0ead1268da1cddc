-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH c AS (
    SELECT event.subscription_channel AS channel_id, count(*) AS n FROM geo_events
    WHERE event.subscription_channel IS NOT NULL GROUP BY ALL
),
t AS (SELECT sum(n) AS total FROM c)
SELECT channel_id, CAST(n AS DOUBLE) AS count_estimate, n / total AS share_estimate
FROM c, t WHERE n >= 0.01 * total
