-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH a AS (
    SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
           count(*) AS messages, count(DISTINCT event.message_from) AS senders
    FROM geo_events WHERE event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY messages DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
           cell_lat, cell_lon, messages, senders FROM a
) WHERE rank <= 100
