-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH contacts AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS u1,
                    greatest(event.message_from, event.message_to) AS u2
    FROM geo_events WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
e AS (
    SELECT u1 AS src, u2 AS dst FROM contacts WHERE u1 <> u2
    UNION ALL SELECT u2, u1 FROM contacts WHERE u1 <> u2
),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY ALL),
mid AS (SELECT e.* FROM e JOIN deg USING (src) WHERE d <= 500)
SELECT a.dst AS user_left, b.dst AS user_right, count(*) AS mutual
FROM mid a JOIN mid b ON a.src = b.src AND a.dst < b.dst
WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.u1 = a.dst AND c.u2 = b.dst)
GROUP BY ALL
