-- DuckDB reference query over view geo_events: the contacts of both users of each pair.
WITH pairs AS MATERIALIZED (
    SELECT DISTINCT least(event.message_from, event.message_to) AS u1, greatest(event.message_from, event.message_to) AS u2
    FROM geo_events WHERE event.message_from <> event.message_to
),
links AS MATERIALIZED (SELECT u1 AS u, u2 AS v FROM pairs UNION ALL SELECT u2, u1 FROM pairs),
both_ AS (
    SELECT p.u1, p.u2, count(*) AS n FROM pairs p
    JOIN links a ON a.u = p.u1 JOIN links b ON b.u = p.u2 AND b.v = a.v GROUP BY ALL
),
either_ AS (
    SELECT p.u1, p.u2, count(DISTINCT l.v) AS n FROM pairs p
    JOIN links l ON (l.u = p.u1 OR l.u = p.u2) AND l.v <> p.u1 AND l.v <> p.u2 GROUP BY ALL
)
SELECT u1, u2, COALESCE(b.n, 0) AS common_contacts, COALESCE(b.n / e.n, 0.0) AS overlap
FROM pairs LEFT JOIN both_ b USING (u1, u2) LEFT JOIN either_ e USING (u1, u2)
