-- DuckDB reference query over views geo_events, geo_cities, event_feed.
SELECT id AS zone_id, city,
       CASE WHEN city = 'Sydney' THEN 'Australia/Sydney'
            WHEN city = 'Melbourne' THEN 'Australia/Melbourne'
            WHEN city = 'Brisbane' THEN 'Australia/Brisbane'
            WHEN city = 'Perth' THEN 'Australia/Perth'
            WHEN city = 'Adelaide' THEN 'Australia/Adelaide'
            ELSE 'Australia/Sydney' END AS timezone
FROM geo_cities
