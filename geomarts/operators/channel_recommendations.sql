-- DuckDB reference query over view geo_events: every two users compared.
WITH ev AS (SELECT unnest(event), lat, lon, date FROM geo_events),
pos AS MATERIALIZED (
    SELECT message_from AS user_id, lat, lon FROM ev
    WHERE message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_from
                               ORDER BY date DESC, COALESCE(message_ts, datetime) DESC NULLS LAST, lat, lon) = 1
),
subs AS MATERIALIZED (
    SELECT DISTINCT subscription_user AS user_id, subscription_channel AS channel_id FROM ev
    WHERE subscription_user IS NOT NULL AND subscription_channel IS NOT NULL
),
near AS (
    SELECT a.user_id, b.user_id AS other FROM pos a JOIN pos b ON a.user_id <> b.user_id
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2)))) <= 1.0
),
counts AS (
    SELECT n.user_id, s.channel_id, count(*) AS neighbours
    FROM near n JOIN subs s ON s.user_id = n.other
    ANTI JOIN subs o ON o.user_id = n.user_id AND o.channel_id = s.channel_id
    GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY neighbours DESC, channel_id) AS INTEGER) AS rank, channel_id, neighbours
FROM counts QUALIFY rank <= 5
