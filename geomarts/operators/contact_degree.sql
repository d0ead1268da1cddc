-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH contacts AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS u1,
                    greatest(event.message_from, event.message_to) AS u2
    FROM geo_events WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
e AS (
    SELECT u1 AS u, u2 AS v FROM contacts WHERE u1 <> u2
    UNION ALL SELECT u2, u1 FROM contacts WHERE u1 <> u2
),
deg AS (SELECT u AS user_id, count(*) AS contacts FROM e GROUP BY ALL),
dm AS (SELECT event.message_from AS f, event.message_to AS t FROM geo_events
       WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL),
sent AS (SELECT f AS user_id, count(*) AS sent FROM dm GROUP BY ALL),
recv AS (SELECT t AS user_id, count(*) AS received FROM dm WHERE f <> t GROUP BY ALL)
SELECT d.user_id, d.contacts, COALESCE(sent, 0) AS sent, COALESCE(received, 0) AS received
FROM deg d LEFT JOIN sent USING (user_id) LEFT JOIN recv USING (user_id)
